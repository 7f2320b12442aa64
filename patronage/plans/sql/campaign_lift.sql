WITH outcomes AS (
    SELECT campaign, is_holdout,
           EXISTS (
               SELECT 1 FROM shop_transactions t
               WHERE t.customer_id = c.customer_id AND amount > 0
                 AND transaction_date - contacted_at::DATE BETWEEN 1 AND 14
           ) AS converted
    FROM (SELECT DISTINCT * FROM campaign_contacts WHERE customer_id IS NOT NULL) c
)
SELECT campaign,
       count(*) FILTER (NOT is_holdout) AS sent_contacts,
       count(*) FILTER (NOT is_holdout AND converted) AS sent_conversions,
       count(*) FILTER (is_holdout) AS holdout_contacts,
       count(*) FILTER (is_holdout AND converted) AS holdout_conversions,
       sent_conversions / nullif(sent_contacts, 0) AS sent_rate,
       holdout_conversions / nullif(holdout_contacts, 0) AS holdout_rate,
       sent_rate / nullif(holdout_rate, 0) AS lift
FROM outcomes
GROUP BY campaign
