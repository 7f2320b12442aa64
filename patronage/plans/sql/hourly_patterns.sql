WITH week AS (SELECT (n // 24 + 1)::INT AS day_of_week, (n % 24)::INT AS hour_of_day FROM range(168) AS hours(n)),
purchases AS (SELECT *, dayofweek(transaction_date) + 1 AS day_of_week FROM {{ _purchases }})
SELECT week.day_of_week, week.hour_of_day,
       count(transaction_id) AS transaction_count,
       avg(amount) AS avg_amount,
       transaction_count / nullif(sum(count(transaction_id)) OVER (PARTITION BY week.day_of_week), 0) AS share_of_day
FROM week
LEFT JOIN purchases USING (day_of_week, hour_of_day)
GROUP BY week.day_of_week, week.hour_of_day
