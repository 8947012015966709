SELECT {raw_columns} FROM trip_records
