WITH unscaled AS (
    SELECT customer_id, age, total_transactions, total_spent, avg_transaction_value, recency_days,
           purchase_frequency, category_diversity, gender_indexed, location_indexed, membership_indexed
    FROM {{ customer_profile }}
    JOIN {{ index_categories }} USING (customer_id)
)
SELECT customer_id,
       coalesce(COLUMNS(* EXCLUDE customer_id) / nullif(stddev_samp(COLUMNS(* EXCLUDE customer_id)) OVER (), 0), 0)
FROM unscaled
