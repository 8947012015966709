-- needs: processed_trips
WITH trips AS (FROM processed_trips WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL),
ranked AS (
  SELECT PULocationID, DOLocationID, fare_amount,
    row_number() OVER (PARTITION BY PULocationID, DOLocationID ORDER BY fare_amount) AS place,
    count(*) OVER (PARTITION BY PULocationID, DOLocationID) AS n
  FROM trips),
usual AS (
  SELECT PULocationID, DOLocationID, avg(fare_amount) AS usual_fare, any_value(n) AS route_rides
  FROM ranked WHERE place IN ((n + 1) // 2, n // 2 + 1) AND n >= 30 GROUP BY ALL)
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance, fare_amount, usual_fare, route_rides
FROM trips JOIN usual USING (PULocationID, DOLocationID)
WHERE fare_amount > 3 * usual_fare + 1e-6
