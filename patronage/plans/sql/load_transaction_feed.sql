WITH lines AS {{ _till_lines }},
loaded AS (
    SELECT * EXCLUDE (file_name, status)
    FROM lines
    WHERE status = 'valid' AND transaction_id NOT IN (SELECT transaction_id FROM shop_transactions)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_id) = 1
)
SELECT line_id,
       CASE WHEN status <> 'valid' THEN status
            WHEN loaded.transaction_id IS NULL THEN 'duplicate'
            ELSE 'loaded' END AS status,
       loaded.* EXCLUDE line_id
FROM lines
LEFT JOIN loaded USING (line_id)
