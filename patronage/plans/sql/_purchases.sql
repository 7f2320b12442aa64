-- The transactions with exact decimal amounts.
SELECT * REPLACE (CAST(amount AS DECIMAL(18, 2)) AS amount)
FROM shop_transactions
