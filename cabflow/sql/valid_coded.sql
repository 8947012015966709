-- needs: raw_numbered
-- Raw rows passing the coded validity rules; NULL fails, NaN is above every number.
SELECT * FROM raw_numbered
WHERE trip_distance > 0
  AND fare_amount > 0
  AND tpep_dropoff_datetime > tpep_pickup_datetime
  AND NOT (passenger_count = 0)
