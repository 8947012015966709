-- needs: processed_trips
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, total_rides,
       {r2:sum_fare} AS sum_fare, {r2:sum_total} AS sum_total FROM (
  SELECT CAST(date_trunc('hour', tpep_pickup_datetime) AS TIMESTAMP) AS window_start, count(*) AS total_rides,
         sum(fare_amount) AS sum_fare, sum(total_amount) AS sum_total
  FROM processed_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1)
