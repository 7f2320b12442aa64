WITH tokens AS (
    SELECT line_id, raw_line, regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw_fields
    FROM signup_feed
), records AS (
    SELECT line_id,
           CASE WHEN len(raw_fields) = 6 AND array_to_string(raw_fields, ',') = raw_line
                THEN [if(field[1] = '"', replace(field[2:-2], '""', '"'), field) FOR field IN raw_fields] END AS fields
    FROM tokens
), lines AS (
    SELECT *,
           CASE WHEN fields IS NULL THEN 'malformed'
                WHEN fields[1] = 'customer_id' THEN 'header'
                WHEN list_contains(fields, '') THEN 'missing'
                WHEN NOT regexp_full_match(fields[2], '\d{1,3}') OR NOT regexp_full_match(fields[6], '\d{4}-\d\d-\d\d')
                  OR TRY_CAST(fields[6] AS DATE) IS NULL THEN 'invalid' END AS flaw
    FROM records
), loaded AS (
    SELECT line_id, fields[1] AS customer_id, TRY_CAST(fields[2] AS INT) AS age, fields[3] AS gender,
           fields[4] AS location, fields[5] AS membership_level, TRY_CAST(fields[6] AS DATE) AS registration_date
    FROM lines
    WHERE flaw IS NULL AND fields[1] NOT IN (SELECT customer_id FROM shop_customers)
    QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY line_id) = 1
)
SELECT line_id, coalesce(flaw, if(customer_id IS NULL, 'duplicate', 'loaded')) AS status, loaded.* EXCLUDE line_id
FROM lines
LEFT JOIN loaded USING (line_id)
