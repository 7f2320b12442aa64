WITH RECURSIVE items AS (
    SELECT DISTINCT customer_id, product_category
    FROM shop_transactions
    WHERE customer_id IS NOT NULL AND product_category IS NOT NULL
), buyers AS (SELECT count(DISTINCT customer_id) AS n FROM items),
held AS (
    SELECT DISTINCT customer_id, []::VARCHAR[] AS labels FROM items
    UNION ALL
    SELECT customer_id, list_append(labels, product_category)
    FROM held
    JOIN items USING (customer_id)
    WHERE len(labels) = 0 OR product_category > labels[-1]
    QUALIFY 50 * count(*) OVER (PARTITION BY labels, product_category) >= (SELECT n FROM buyers)
)
SELECT array_to_string(labels, '|') AS categories, len(labels)::INT AS set_size,
       count(*) AS customer_count, count(*) / (SELECT n FROM buyers) AS support
FROM held
WHERE len(labels) > 0
GROUP BY labels
