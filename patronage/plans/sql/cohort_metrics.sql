SELECT strftime(registration_date, '%Y-%m') AS cohort_month,
       count(DISTINCT customer_id) AS cohort_size,
       sum(amount)::DOUBLE AS total_revenue,
       count(*) AS total_transactions,
       total_revenue / cohort_size AS revenue_per_customer,
       total_transactions / cohort_size AS transactions_per_customer
FROM {{ _purchases }}
JOIN shop_customers USING (customer_id)
GROUP BY cohort_month
ORDER BY cohort_month
