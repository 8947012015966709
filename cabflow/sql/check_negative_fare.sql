SELECT count(*) FILTER (WHERE fare_amount < 0) AS negative_fare FROM trip_records
