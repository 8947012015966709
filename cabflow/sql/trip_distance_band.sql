-- needs: processed_trips
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance,
  CASE WHEN trip_distance < 1 THEN '0-1 miles'
       WHEN trip_distance < 3 THEN '1-3 miles'
       WHEN trip_distance < 6 THEN '3-6 miles'
       WHEN trip_distance < 10 THEN '6-10 miles'
       ELSE '10+ miles' END AS distance_range
FROM processed_trips
