SELECT product_category, count(*) AS purchase_count, sum(amount)::DOUBLE AS total_revenue, avg(amount) AS avg_price
FROM {{ _purchases }}
GROUP BY product_category
ORDER BY total_revenue DESC NULLS LAST, product_category NULLS LAST
