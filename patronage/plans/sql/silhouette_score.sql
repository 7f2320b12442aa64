-- The mean squared distance from x to a segment is the sum over the features of x^2 - 2 x mean(y) + mean(y^2).
WITH coordinates AS (
    SELECT customer_id, customer_segment, feature, x
    FROM (UNPIVOT {{ scale_features }} ON COLUMNS(* EXCLUDE customer_id) INTO NAME feature VALUE x)
    JOIN {{ rfm_segments }} USING (customer_id)
), moments AS (
    SELECT customer_segment AS target, feature, count(*) AS members, avg(x) AS mean, avg(x * x) AS mean_square
    FROM coordinates
    GROUP BY ALL
), distances AS (
    SELECT customer_id, customer_segment, target, members, sum(x * x - 2 * x * mean + mean_square) AS distance
    FROM coordinates
    JOIN moments USING (feature)
    GROUP BY ALL
), scores AS (
    SELECT customer_segment,
           min(distance * members / nullif(members - 1, 0)) FILTER (target = customer_segment) AS a,
           min(distance) FILTER (target <> customer_segment) AS b,
           CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a = b THEN 0 ELSE (b - a) / greatest(a, b) END AS score
    FROM distances
    GROUP BY customer_id, customer_segment
)
SELECT coalesce(customer_segment, 'All') AS customer_segment, count(*) AS customer_count, avg(score) AS silhouette
FROM scores
GROUP BY ROLLUP (customer_segment)
HAVING count(*) > 0
