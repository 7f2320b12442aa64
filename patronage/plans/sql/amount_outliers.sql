WITH priced AS (
    SELECT DISTINCT *, (abs(amount) * 100)::BIGINT // greatest(quantity, 1) AS unit_cents FROM shop_transactions
), compared AS (
    SELECT *, quantile_disc(unit_cents, 0.5) OVER (PARTITION BY product_category) AS median_cents
    FROM priced
    WHERE unit_cents > 0
)
SELECT transaction_id, customer_id, product_category, amount,
       unit_cents / 100 AS unit_price, median_cents / 100 AS median_unit_price
FROM compared
WHERE unit_cents >= 20 * median_cents
