-- needs: processed_trips
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS total_rides
FROM processed_trips GROUP BY 1 ORDER BY 1
