-- The segment of each of the 125 score triples.
SELECT r::INT AS recency_score, f::INT AS frequency_score, m::INT AS monetary_score,
       concat(r, f, m) AS rfm_score,
       CASE WHEN r = 5 AND f = 5 AND m = 5 THEN 'Champions'
            WHEN r = 5 AND m = 5 THEN 'Loyal Customers'
            WHEN r = 5 THEN 'Potential Loyalists'
            WHEN f = 5 OR m = 5 THEN 'Big Spenders'
            WHEN r = 3 THEN 'At Risk'
            WHEN r = 1 THEN 'Lost'
            ELSE 'Regular' END AS customer_segment
FROM (SELECT n // 25 + 1 AS r, n // 5 % 5 + 1 AS f, n % 5 + 1 AS m FROM range(125) AS triples(n))
