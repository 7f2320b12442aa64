WITH RECURSIVE snapshots AS {{ _snapshots }},
segments AS (SELECT DISTINCT customer_segment FROM {{ _segment_of_scores }}),
moves AS (
    SELECT a.customer_segment, b.customer_segment AS destination,
           count(*) / sum(count(*)) OVER (PARTITION BY a.customer_segment) AS chance
    FROM snapshots a
    JOIN snapshots b ON b.customer_id = a.customer_id AND b.snapshot_date = last_day(a.snapshot_date + 1)
    GROUP BY a.customer_segment, b.customer_segment
), chances AS (
    FROM moves
    UNION ALL
    SELECT customer_segment, customer_segment, (customer_segment NOT IN (SELECT customer_segment FROM moves))::INT
    FROM segments
), forecast AS (
    SELECT 0 AS months_ahead, customer_segment, count(customer_id)::DOUBLE AS expected_customers
    FROM segments
    LEFT JOIN (FROM snapshots WHERE snapshot_date = '2024-12-31') USING (customer_segment)
    GROUP BY customer_segment
    UNION ALL
    SELECT months_ahead + 1, destination, sum(expected_customers * chance)
    FROM forecast
    JOIN chances USING (customer_segment)
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT * FROM forecast
