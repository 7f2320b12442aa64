WITH ranked AS (
    SELECT total_spent::DECIMAL(18, 2) AS spent,
           1 + 100 * (row_number() OVER (ORDER BY total_spent DESC, customer_id) - 1) // count(*) OVER ()
               AS percentile
    FROM {{ customer_profile }}
)
SELECT percentile::INT AS spend_percentile,
       count(*) AS customer_count,
       min(spent)::DOUBLE AS min_spent,
       max(spent)::DOUBLE AS max_spent,
       sum(spent)::DOUBLE AS revenue,
       sum(sum(spent)) OVER (ORDER BY percentile) / nullif(sum(sum(spent)) OVER (), 0) AS cumulative_share
FROM ranked
GROUP BY percentile
