SELECT transaction_id, transaction_date,
       year(transaction_date)::INT AS year,
       month(transaction_date)::INT AS month,
       (dayofweek(transaction_date) + 1)::INT AS day_of_week,
       coalesce(isodow(transaction_date) >= 6, false)::INT AS is_weekend,
       coalesce(month(transaction_date) >= 11, false)::INT AS is_holiday_season
FROM shop_transactions
