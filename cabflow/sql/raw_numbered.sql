-- Raw trips with their 1-based position in table order.
SELECT *, row_number() OVER () AS row_pos FROM trip_records
