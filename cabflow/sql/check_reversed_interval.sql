SELECT count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS reversed_interval FROM trip_records
