SELECT count(*) AS distinct_keys FROM (
  SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID FROM trip_records)
