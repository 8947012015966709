-- needs: processed_trips
SELECT pickup_date, total_rides, {r2:total_amount} AS total_amount, {r2:avg_amount} AS avg_amount FROM (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS total_rides,
         sum(total_amount) AS total_amount, avg(total_amount) AS avg_amount
  FROM processed_trips GROUP BY 1)
ORDER BY pickup_date
