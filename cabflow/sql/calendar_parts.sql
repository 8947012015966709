SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
  CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month
FROM trip_records
