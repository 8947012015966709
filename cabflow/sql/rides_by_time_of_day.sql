-- needs: processed_trips
SELECT pickup_time_of_day, total_rides, {r2:avg_amount} AS avg_amount, {r2:avg_distance} AS avg_distance FROM (
  SELECT pickup_time_of_day, count(*) AS total_rides, avg(fare_amount) AS avg_amount, avg(trip_distance) AS avg_distance
  FROM processed_trips GROUP BY pickup_time_of_day)
ORDER BY total_rides DESC, pickup_time_of_day
