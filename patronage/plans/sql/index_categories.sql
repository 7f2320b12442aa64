WITH counted AS (
    SELECT *,
           count(*) OVER (PARTITION BY gender) AS same_gender,
           count(*) OVER (PARTITION BY location) AS same_location,
           count(*) OVER (PARTITION BY membership_level) AS same_level
    FROM shop_customers
)
SELECT customer_id,
       (dense_rank() OVER (ORDER BY same_gender DESC, gender) - 1)::DOUBLE AS gender_indexed,
       (dense_rank() OVER (ORDER BY same_location DESC, location) - 1)::DOUBLE AS location_indexed,
       (dense_rank() OVER (ORDER BY same_level DESC, membership_level) - 1)::DOUBLE AS membership_indexed
FROM counted
