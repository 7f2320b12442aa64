SELECT file_name, status, count(*) AS line_count,
       (sum(TRY_CAST(amount::VARCHAR AS DECIMAL(38, 2))) FILTER (status = 'valid'))::DOUBLE AS total_amount
FROM {{ _till_lines }}
GROUP BY file_name, status
