WITH deciding AS (
    FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT customer_id, age, gender, location, membership_level, registration_date, update_id AS last_update_id
FROM deciding
WHERE NOT is_deleted
UNION ALL
SELECT *, NULL
FROM shop_customers
ANTI JOIN deciding USING (customer_id)
