-- needs: processed_trips
SELECT PULocationID, total_rides, {r2:avg_amount_by_mile} AS avg_amount_by_mile FROM (
  SELECT PULocationID, count(*) AS total_rides, avg(fare_amount / NULLIF(trip_distance, 0)) AS avg_amount_by_mile
  FROM processed_trips GROUP BY 1)
