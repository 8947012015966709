-- needs: valid_coded, processed_trips
WITH withdrawn AS (
  SELECT DISTINCT file_name FROM source_files WHERE period_year = 2025 AND period_month = 3),
others AS (
  SELECT * FROM valid_coded WHERE source_file NOT IN (FROM withdrawn)
  QUALIFY row_number() OVER (
    PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID ORDER BY row_pos) = 1),
after AS (
  SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS y, CAST(month(tpep_pickup_datetime) AS INTEGER) AS m, count(*) AS n
  FROM others GROUP BY ALL),
before AS (
  SELECT pickup_year, pickup_month, count(*) AS n, count(*) FILTER (source_file IN (FROM withdrawn)) AS lost
  FROM processed_trips GROUP BY ALL)
SELECT pickup_year, pickup_month, b.n AS rides_before, coalesce(a.n, 0) AS rides_after,
  b.n - coalesce(a.n, 0) AS withdrawn_rides, b.lost - (b.n - coalesce(a.n, 0)) AS replaced_rides
FROM before b LEFT JOIN after a ON a.y = pickup_year AND a.m = pickup_month WHERE b.lost > 0
