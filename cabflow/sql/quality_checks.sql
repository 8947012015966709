SELECT
  count(*) FILTER (WHERE trip_distance <= 0) AS nonpositive_distance,
  count(*) FILTER (WHERE fare_amount < 0) AS negative_fare,
  count(*) FILTER (WHERE passenger_count IS NULL OR passenger_count = 0) AS missing_passengers,
  count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS reversed_interval
FROM trip_records
