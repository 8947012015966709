-- needs: processed_trips
-- Processed trips per one-hour pickup window.
SELECT CAST(date_trunc('hour', tpep_pickup_datetime) AS TIMESTAMP) AS window_start, count(*) AS n
FROM processed_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1
