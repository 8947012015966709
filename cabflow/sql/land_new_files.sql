WITH offers AS (
  SELECT file_name, coalesce(bool_or(http_status = 200), false) AS fetched
  FROM source_files WHERE period_year = 2025 GROUP BY file_name),
present AS (SELECT DISTINCT file_name FROM raw_listing),
plan AS (
  SELECT o.file_name,
    CASE WHEN p.file_name IS NOT NULL THEN 'skipped' WHEN o.fetched THEN 'landed' ELSE 'failed' END AS status
  FROM offers o LEFT JOIN present p ON o.file_name = p.file_name),
counts AS (SELECT source_file, count(*) AS n FROM trip_records GROUP BY source_file)
SELECT plan.file_name, plan.status, CASE WHEN plan.status = 'landed' THEN coalesce(counts.n, 0) ELSE 0 END AS rows
FROM plan LEFT JOIN counts ON plan.file_name = counts.source_file
