WITH buyers AS (
    SELECT customer_id,
           list(DISTINCT year(transaction_date)) AS years,
           coalesce(sum(amount) FILTER (year(transaction_date) = 2023), 0) AS earlier,
           coalesce(sum(amount) FILTER (year(transaction_date) = 2024), 0) AS later
    FROM {{ _purchases }}
    WHERE transaction_date <= '2024-12-31'
    GROUP BY customer_id
)
SELECT CASE WHEN customer_id IS NULL THEN 'anonymous'
            WHEN 2024 NOT IN years THEN 'lost'
            WHEN years = [2024] THEN 'new'
            WHEN 2023 NOT IN years THEN 'reactivated'
            WHEN later > earlier THEN 'grew'
            WHEN later < earlier THEN 'shrank'
            ELSE 'steady' END AS movement,
       count(customer_id) AS customer_count,
       sum(earlier)::DOUBLE AS previous_revenue,
       sum(later)::DOUBLE AS current_revenue,
       sum(later - earlier)::DOUBLE AS revenue_change
FROM buyers
WHERE list_max(years) >= 2023
GROUP BY movement
