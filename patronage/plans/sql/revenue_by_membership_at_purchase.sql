SELECT strftime(transaction_date, '%Y-%m') AS purchase_month,
       period_number IS NOT NULL AS is_member,
       membership_level,
       count(*) AS transaction_count,
       coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM {{ _purchases }} t
LEFT JOIN {{ membership_history }} h
       ON h.customer_id = t.customer_id
      AND transaction_date::TIMESTAMP >= coalesce(valid_from, '-infinity')
      AND transaction_date::TIMESTAMP < coalesce(valid_to, 'infinity')
WHERE transaction_date IS NOT NULL
GROUP BY ALL
