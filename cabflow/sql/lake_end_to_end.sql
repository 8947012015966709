-- needs: processed_trips
SELECT pickup_month, total_rides, {r2:total_amount} AS total_amount, {r2:avg_amount} AS avg_amount FROM (
  SELECT pickup_month, count(*) AS total_rides, sum(total_amount) AS total_amount, avg(total_amount) AS avg_amount
  FROM processed_trips WHERE pickup_year = 2025 GROUP BY pickup_month)
ORDER BY pickup_month
