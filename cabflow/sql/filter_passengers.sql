SELECT {raw_columns} FROM trip_records WHERE NOT (passenger_count = 0)
