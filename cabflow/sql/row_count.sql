SELECT count(*) AS total_rows FROM trip_records
