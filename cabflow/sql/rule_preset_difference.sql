-- needs: processed_trips, processed_documented
SELECT direction, cause, count(*) AS rows FROM (
  SELECT 'documented_only' AS direction,
    CASE WHEN d.passenger_count IS NULL THEN 'null_passengers'
         WHEN d.fare_amount = 0 THEN 'zero_fare'
         WHEN d.tpep_dropoff_datetime = d.tpep_pickup_datetime THEN 'zero_duration'
         ELSE 'dedup' END AS cause
  FROM processed_documented d ANTI JOIN processed_trips c ON d.row_pos = c.row_pos
  UNION ALL
  SELECT 'coded_only', 'dedup'
  FROM processed_trips c ANTI JOIN processed_documented d ON d.row_pos = c.row_pos)
GROUP BY direction, cause
