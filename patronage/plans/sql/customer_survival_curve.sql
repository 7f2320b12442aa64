WITH buyers AS (
    SELECT membership_level,
           (max(transaction_date) - min(transaction_date))::INT AS tenure_days,
           DATE '2024-12-31' - max(transaction_date) > 90 AS has_churned
    FROM shop_transactions
    JOIN shop_customers USING (customer_id)
    WHERE transaction_date <= '2024-12-31'
    GROUP BY customer_id, membership_level
), steps AS (
    SELECT membership_level, tenure_days,
           (sum(count(*)) OVER (PARTITION BY membership_level ORDER BY tenure_days DESC))::BIGINT AS at_risk,
           count(*) FILTER (has_churned) AS churned,
           count(*) FILTER (NOT has_churned) AS censored
    FROM buyers
    GROUP BY membership_level, tenure_days
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY membership_level ORDER BY tenure_days) AS survival
FROM steps
