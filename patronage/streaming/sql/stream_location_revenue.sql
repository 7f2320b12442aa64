WITH windowed AS (
    SELECT time_bucket(INTERVAL 6 HOURS, received_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start,
           location, amount
    FROM (SELECT DISTINCT * FROM {{ _purchases }})
    LEFT JOIN shop_customers USING (customer_id)
)
SELECT window_start, location, count(*) AS transaction_count, coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM windowed
GROUP BY window_start, location
