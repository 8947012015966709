-- needs: processed_trips
SELECT PULocationID, DOLocationID, total_rides, {r2:avg_amount} AS avg_amount, {r2:avg_distance} AS avg_distance FROM (
  SELECT PULocationID, DOLocationID, count(*) AS total_rides, avg(fare_amount) AS avg_amount,
         avg(trip_distance) AS avg_distance
  FROM processed_trips GROUP BY 1, 2)
