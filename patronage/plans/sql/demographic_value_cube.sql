SELECT grouping(age_band, gender, location, membership_level)::INT AS rolled_up,
       age_band, gender, location, membership_level,
       count(*) AS customer_count,
       count(*) FILTER (total_transactions > 0) AS buyer_count,
       count(*) FILTER (recency_days > 90) AS high_risk_count,
       sum(total_spent::DECIMAL(18, 2))::DOUBLE AS total_spent,
       avg(total_spent::DECIMAL(18, 2)) AS avg_lifetime_value
FROM (SELECT *, (floor(age / 10) * 10)::INT AS age_band FROM {{ customer_profile }})
GROUP BY CUBE (age_band, gender, location, membership_level)
HAVING count(*) > 0
