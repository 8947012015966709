-- needs: processed_trips
WITH files AS (
  SELECT DISTINCT period_year * 12 + period_month AS number, period_year, period_month, file_name,
    file_name IN (SELECT file_name FROM source_files WHERE http_status = 200) AS arrived
  FROM source_files)
SELECT period_month, count(*) AS files, count(*) FILTER (arrived) AS arrived_files,
  bool_and(arrived) AND NOT EXISTS (SELECT 1 FROM files n WHERE n.number = f.number + 1 AND NOT n.arrived) AS complete,
  (SELECT count(*) FROM processed_trips p WHERE p.pickup_year = 2025 AND p.pickup_month = f.period_month) AS total_rides
FROM files f WHERE period_year = 2025 GROUP BY period_month, number
