-- needs: processed_trips
SELECT distance_range, total_rides, {r2:avg_trip_duration} AS avg_trip_duration, {r2:avg_amount} AS avg_amount,
       {r2:avg_amount_by_mile} AS avg_amount_by_mile FROM (
  SELECT CASE WHEN trip_distance < 1 THEN '0-1 miles'
              WHEN trip_distance < 3 THEN '1-3 miles'
              WHEN trip_distance < 6 THEN '3-6 miles'
              WHEN trip_distance < 10 THEN '6-10 miles'
              ELSE '10+ miles' END AS distance_range,
         count(*) AS total_rides,
         avg(trip_duration_minutes) AS avg_trip_duration,
         avg(fare_amount) AS avg_amount,
         avg(fare_amount / NULLIF(trip_distance, 0)) AS avg_amount_by_mile
  FROM processed_trips GROUP BY 1)
ORDER BY total_rides DESC, distance_range
