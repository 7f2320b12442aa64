WITH sales AS (
    SELECT DISTINCT * FROM {{ _purchases }} WHERE amount > 0 AND transaction_date IS NOT NULL
), credited AS (
    SELECT campaign, channel, amount
    FROM sales s
    LEFT JOIN (FROM campaign_contacts WHERE NOT is_holdout) c
           ON c.customer_id = s.customer_id AND transaction_date - contacted_at::DATE BETWEEN 1 AND 14
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY contacted_at DESC, contact_id DESC) = 1
)
SELECT campaign, channel, count(*) AS transaction_count, sum(amount)::DOUBLE AS revenue
FROM credited
GROUP BY campaign, channel
