WITH yearly AS (
    SELECT year(transaction_date)::INT AS year, product_category,
           coalesce(sum(amount) FILTER (month(transaction_date) >= 11), 0)::DOUBLE AS holiday_revenue,
           coalesce(sum(amount) FILTER (month(transaction_date) < 11), 0)::DOUBLE AS other_revenue
    FROM {{ _purchases }}
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       CASE WHEN other_revenue > 0
            THEN (holiday_revenue / 61) / (other_revenue / dayofyear(make_date(year, 10, 31))) END AS lift
FROM yearly
