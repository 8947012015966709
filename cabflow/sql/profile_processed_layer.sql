-- needs: processed_trips
SELECT pickup_year, pickup_month, 'trip_distance' AS column_name, count(trip_distance) AS n, avg(trip_distance) AS mean,
       stddev_samp(trip_distance) AS stddev, min(trip_distance) AS min, max(trip_distance) AS max
FROM processed_trips GROUP BY ALL
UNION ALL
SELECT pickup_year, pickup_month, 'fare_amount', count(fare_amount), avg(fare_amount), stddev_samp(fare_amount),
       min(fare_amount), max(fare_amount)
FROM processed_trips GROUP BY ALL
UNION ALL
SELECT pickup_year, pickup_month, 'tip_amount', count(tip_amount), avg(tip_amount), stddev_samp(tip_amount),
       min(tip_amount), max(tip_amount)
FROM processed_trips GROUP BY ALL
UNION ALL
SELECT pickup_year, pickup_month, 'total_amount', count(total_amount), avg(total_amount), stddev_samp(total_amount),
       min(total_amount), max(total_amount)
FROM processed_trips GROUP BY ALL
UNION ALL
SELECT pickup_year, pickup_month, 'trip_duration_minutes', count(trip_duration_minutes), avg(trip_duration_minutes),
       stddev_samp(trip_duration_minutes), min(trip_duration_minutes), max(trip_duration_minutes)
FROM processed_trips GROUP BY ALL
