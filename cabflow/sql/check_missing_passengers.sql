SELECT count(*) FILTER (WHERE passenger_count IS NULL OR passenger_count = 0) AS missing_passengers FROM trip_records
