WITH items AS (
    SELECT DISTINCT customer_id, transaction_date, product_category
    FROM shop_transactions
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND product_category IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_category) AS baskets,
           (SELECT count(DISTINCT (customer_id, transaction_date)) FROM items) AS all_baskets
    FROM items
)
SELECT a.product_category AS category_a, b.product_category AS category_b,
       count(*) AS pair_baskets,
       count(*) / a.all_baskets AS support,
       count(*) / a.baskets AS confidence,
       confidence / (b.baskets / a.all_baskets) AS lift
FROM counted a
JOIN counted b USING (customer_id, transaction_date)
WHERE a.product_category <> b.product_category
GROUP BY category_a, category_b, a.baskets, b.baskets, a.all_baskets
