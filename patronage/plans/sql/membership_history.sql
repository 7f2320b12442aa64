WITH events AS (
    SELECT customer_id, NULL::TIMESTAMP AS changed_at, false AS is_deleted, membership_level FROM shop_customers
    UNION ALL
    SELECT customer_id, changed_at, is_deleted, membership_level
    FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
), changes AS (
    FROM events
    WINDOW customer AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
    QUALIFY is_deleted OR coalesce(lag(is_deleted) OVER customer, true)
         OR membership_level IS DISTINCT FROM lag(membership_level) OVER customer
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST) AS valid_to
    FROM changes
)
SELECT customer_id,
       (row_number() OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST))::INT AS period_number,
       membership_level, changed_at AS valid_from, valid_to
FROM periods
WHERE NOT is_deleted
