WITH t AS (SELECT count(*) AS total_rows FROM trip_records),
     d AS (SELECT count(*) AS distinct_keys FROM (
             SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID
             FROM trip_records))
SELECT total_rows, distinct_keys, total_rows - distinct_keys AS duplicated_rows FROM t, d
