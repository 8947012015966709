SELECT {raw_columns} FROM trip_records WHERE trip_distance > 0
