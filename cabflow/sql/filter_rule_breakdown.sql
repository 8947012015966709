WITH f AS (
  SELECT NOT coalesce(trip_distance > 0, false) AS d,
         NOT coalesce(fare_amount > 0, false) AS f,
         NOT coalesce(tpep_dropoff_datetime > tpep_pickup_datetime, false) AS t,
         NOT coalesce(passenger_count <> 0, false) AS p
  FROM trip_records)
SELECT 'distance' AS rule, count(*) FILTER (WHERE d) AS failing_rows,
       count(*) FILTER (WHERE d AND NOT f AND NOT t AND NOT p) AS only_rule_rows FROM f
UNION ALL
SELECT 'fare', count(*) FILTER (WHERE f), count(*) FILTER (WHERE f AND NOT d AND NOT t AND NOT p) FROM f
UNION ALL
SELECT 'time_order', count(*) FILTER (WHERE t), count(*) FILTER (WHERE t AND NOT d AND NOT f AND NOT p) FROM f
UNION ALL
SELECT 'passengers', count(*) FILTER (WHERE p), count(*) FILTER (WHERE p AND NOT d AND NOT f AND NOT t) FROM f
UNION ALL
SELECT 'all', count(*) FILTER (WHERE d OR f OR t OR p), CAST(NULL AS BIGINT) FROM f
