SELECT customer_segment, product_category,
       count(*) AS purchase_count,
       count(DISTINCT customer_id) AS buyers,
       coalesce(sum(amount), 0)::DOUBLE AS revenue,
       (count(*) / sum(count(*)) OVER (PARTITION BY customer_segment))
           / (sum(count(*)) OVER (PARTITION BY product_category) / sum(count(*)) OVER ()) AS lift
FROM {{ _purchases }}
JOIN {{ _segmented }} USING (customer_id)
WHERE product_category IS NOT NULL
GROUP BY customer_segment, product_category
