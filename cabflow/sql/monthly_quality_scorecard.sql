-- needs: file_periods, processed_trips
WITH by_month AS (
  SELECT p.period_year, p.period_month, count(*) AS raw_rows,
    count(*) FILTER (WHERE t.trip_distance <= 0) AS nonpositive_distance,
    count(*) FILTER (WHERE t.fare_amount < 0) AS negative_fare,
    count(*) FILTER (WHERE t.passenger_count IS NULL OR t.passenger_count = 0) AS missing_passengers,
    count(*) FILTER (WHERE t.tpep_dropoff_datetime < t.tpep_pickup_datetime) AS reversed_interval,
    count(DISTINCT row(t.VendorID, t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.PULocationID, t.DOLocationID))
      AS distinct_keys
  FROM trip_records t JOIN file_periods p ON t.source_file = p.file_name
  GROUP BY 1, 2),
kept AS (
  SELECT p.period_year, p.period_month, count(*) AS kept_rows
  FROM processed_trips x JOIN file_periods p ON x.source_file = p.file_name
  GROUP BY 1, 2)
SELECT CAST(b.period_year AS INTEGER) AS period_year, CAST(b.period_month AS INTEGER) AS period_month, b.raw_rows,
  b.nonpositive_distance, b.negative_fare, b.missing_passengers, b.reversed_interval,
  b.raw_rows - b.distinct_keys AS duplicated_rows, coalesce(k.kept_rows, 0) AS kept_rows
FROM by_month b LEFT JOIN kept k ON b.period_year = k.period_year AND b.period_month = k.period_month
