SELECT transaction_date, product_category,
       count(*) FILTER (NOT is_late) AS transaction_count,
       coalesce(sum(amount) FILTER (NOT is_late), 0)::DOUBLE AS revenue,
       count(*) FILTER (is_late) AS late_count,
       coalesce(sum(amount) FILTER (is_late), 0)::DOUBLE AS late_revenue
FROM (SELECT DISTINCT *, received_at::DATE - transaction_date > 7 AS is_late FROM {{ _purchases }})
WHERE transaction_date IS NOT NULL
GROUP BY transaction_date, product_category
