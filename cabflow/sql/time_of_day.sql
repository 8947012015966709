SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
  CASE WHEN hour(tpep_pickup_datetime) BETWEEN 0 AND 5 THEN 'night'
       WHEN hour(tpep_pickup_datetime) BETWEEN 6 AND 11 THEN 'morning'
       WHEN hour(tpep_pickup_datetime) BETWEEN 12 AND 17 THEN 'afternoon'
       ELSE 'evening' END AS pickup_time_of_day
FROM trip_records
