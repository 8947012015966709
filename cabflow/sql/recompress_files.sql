WITH rows_by_file AS (
  SELECT source_file, count(*) AS n
  FROM (SELECT source_file FROM trip_records UNION ALL SELECT source_file FROM legacy_trip_records)
  GROUP BY source_file
)
SELECT l.path,
  CASE WHEN l.codec IS NULL THEN 'unreadable' WHEN lower(l.codec) <> 'snappy' THEN 'rewritten' ELSE 'skipped' END AS action,
  CASE WHEN l.codec IS NOT NULL AND lower(l.codec) <> 'snappy' THEN coalesce(c.n, 0) ELSE 0 END AS rows
FROM raw_listing l LEFT JOIN rows_by_file c ON l.file_name = c.source_file
