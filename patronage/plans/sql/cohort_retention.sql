WITH members AS (SELECT customer_id, date_trunc('month', registration_date) AS cohort FROM shop_customers),
cells AS (
    SELECT cohort, count(*) AS cohort_size,
           unnest(generate_series(cohort, DATE '2024-12-01', INTERVAL 1 MONTH)) AS month
    FROM members
    GROUP BY cohort
), purchases AS (
    SELECT cohort, date_trunc('month', transaction_date) AS month, customer_id, amount
    FROM {{ _purchases }}
    JOIN members USING (customer_id)
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       date_diff('month', cohort, month)::INT AS month_offset,
       cohort_size,
       count(DISTINCT customer_id) AS active_buyers,
       active_buyers / cohort_size AS retention_rate,
       coalesce(sum(amount), 0)::DOUBLE AS revenue,
       sum(coalesce(sum(amount), 0)) OVER (PARTITION BY cohort ORDER BY month) / cohort_size AS cumulative_value
FROM cells
LEFT JOIN purchases USING (cohort, month)
GROUP BY cohort, month, cohort_size
