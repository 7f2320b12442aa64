-- The till lines with typed members and the status malformed, missing, invalid or valid.
WITH objects AS (
    SELECT line_id, file_name,
           CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{') THEN raw_line::JSON END AS line
    FROM transaction_feed
), typed AS (
    SELECT *,
           CASE WHEN json_type(line -> 'transaction_id') = 'VARCHAR' THEN line ->> 'transaction_id' END
               AS transaction_id,
           CASE WHEN json_type(line -> 'customer_id') = 'VARCHAR' THEN line ->> 'customer_id' END AS customer_id,
           CASE WHEN regexp_full_match(line ->> 'transaction_date', '\d{4}-\d\d-\d\d')
                THEN TRY_CAST(line ->> 'transaction_date' AS DATE) END AS transaction_date,
           CASE WHEN json_type(line -> 'product_category') = 'VARCHAR' THEN line ->> 'product_category' END
               AS product_category,
           CASE WHEN json_type(line -> 'amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(line ->> 'amount' AS DOUBLE) END AS amount,
           CASE WHEN json_type(line -> 'quantity') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(line ->> 'quantity' AS INT) END AS quantity,
           CASE WHEN json_type(line -> 'payment_method') = 'VARCHAR' THEN line ->> 'payment_method' END
               AS payment_method,
           CASE WHEN json_type(line -> 'hour_of_day') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(line ->> 'hour_of_day' AS INT) END AS hour_of_day
    FROM objects
)
SELECT * EXCLUDE line,
       CASE WHEN line IS NULL THEN 'malformed'
            WHEN (line ->> 'transaction_id') IS NULL OR (line ->> 'transaction_date') IS NULL
              OR (line ->> 'amount') IS NULL THEN 'missing'
            WHEN transaction_id IS NULL OR transaction_date IS NULL OR amount IS NULL
              OR ((line ->> 'customer_id') IS NOT NULL AND customer_id IS NULL)
              OR ((line ->> 'product_category') IS NOT NULL AND product_category IS NULL)
              OR ((line ->> 'payment_method') IS NOT NULL AND payment_method IS NULL)
              OR ((line ->> 'quantity') IS NOT NULL AND coalesce(quantity, 0) < 1)
              OR ((line ->> 'hour_of_day') IS NOT NULL AND coalesce(hour_of_day, -1) NOT BETWEEN 0 AND 23)
                THEN 'invalid'
            ELSE 'valid' END AS status
FROM typed
