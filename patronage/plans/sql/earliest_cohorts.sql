SELECT *
FROM {{ cohort_metrics }}
ORDER BY cohort_month
LIMIT 10
