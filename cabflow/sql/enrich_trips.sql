SELECT {raw_columns},
  round((epoch_us(tpep_dropoff_datetime) // 1000000 - epoch_us(tpep_pickup_datetime) // 1000000) / 60.0, 2)
    AS trip_duration_minutes,
  CASE WHEN hour(tpep_pickup_datetime) BETWEEN 0 AND 5 THEN 'night'
       WHEN hour(tpep_pickup_datetime) BETWEEN 6 AND 11 THEN 'morning'
       WHEN hour(tpep_pickup_datetime) BETWEEN 12 AND 17 THEN 'afternoon'
       ELSE 'evening' END AS pickup_time_of_day,
  CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
  CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month
FROM trip_records
