-- needs: processed_trips
SELECT PULocationID, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS total_pickups
FROM processed_trips GROUP BY 1, 2
