SELECT count(*) FILTER (WHERE trip_distance <= 0) AS nonpositive_distance FROM trip_records
