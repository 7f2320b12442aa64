-- The customer profile with scores, segment and churn tier.
WITH measures AS {{ customer_profile }}
SELECT * FROM {{ _labelled }}
