WITH monthly AS (
    SELECT product_category, date_trunc('month', transaction_date) AS month, coalesce(sum(amount), 0) AS takings
    FROM {{ _purchases }}
    WHERE product_category IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY ALL
), earning AS (FROM monthly WHERE takings > 0)
SELECT m.product_category,
       strftime(m.month, '%Y-%m') AS purchase_month,
       m.takings::DOUBLE AS revenue,
       (rank() OVER (PARTITION BY m.month ORDER BY m.takings DESC))::INT AS revenue_rank,
       m.takings / a.takings - 1 AS month_growth,
       m.takings / b.takings - 1 AS year_growth
FROM monthly m
LEFT JOIN earning a ON a.product_category = m.product_category AND a.month = m.month - INTERVAL 1 MONTH
LEFT JOIN earning b ON b.product_category = m.product_category AND b.month = m.month - INTERVAL 1 YEAR
