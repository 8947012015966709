SELECT {raw_columns} FROM trip_records WHERE fare_amount > 0
