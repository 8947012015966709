WITH files AS (
  SELECT CAST(regexp_extract(file_name, '^trips_2025-(\d\d)_.*\.parquet$', 1) AS INTEGER) AS month, file_name, size_bytes
  FROM raw_listing WHERE regexp_matches(file_name, '^trips_2025-(\d\d)_.*\.parquet$')),
months AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13))
SELECT m.month, f.file_name, f.size_bytes, f.file_name IS NOT NULL AS present,
  (SELECT count(DISTINCT month) FROM files) AS months_present
FROM months m LEFT JOIN files f ON m.month = f.month
