-- needs: file_periods
SELECT t.source_file, CAST(p.period_year AS INTEGER) AS period_year, CAST(p.period_month AS INTEGER) AS period_month,
  count(*) AS rows,
  count(*) FILTER (WHERE year(t.tpep_pickup_datetime) * 12 + month(t.tpep_pickup_datetime)
                         = p.period_year * 12 + p.period_month) AS in_period,
  count(*) FILTER (WHERE year(t.tpep_pickup_datetime) * 12 + month(t.tpep_pickup_datetime)
                         < p.period_year * 12 + p.period_month) AS earlier,
  count(*) FILTER (WHERE year(t.tpep_pickup_datetime) * 12 + month(t.tpep_pickup_datetime)
                         > p.period_year * 12 + p.period_month) AS later,
  count(*) FILTER (WHERE t.tpep_pickup_datetime IS NULL) AS null_pickup,
  min(t.tpep_pickup_datetime) AS earliest_pickup,
  max(t.tpep_pickup_datetime) AS latest_pickup
FROM trip_records t LEFT JOIN file_periods p ON t.source_file = p.file_name
GROUP BY t.source_file, p.period_year, p.period_month
