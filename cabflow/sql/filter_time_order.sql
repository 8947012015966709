SELECT {raw_columns} FROM trip_records WHERE tpep_dropoff_datetime > tpep_pickup_datetime
