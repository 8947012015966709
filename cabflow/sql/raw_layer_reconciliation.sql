WITH src AS (
  SELECT file_name, size_bytes AS source_bytes FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM source_files WHERE http_status = 200)
  WHERE rn = 1),
raw AS (SELECT file_name, size_bytes AS raw_bytes, codec AS raw_codec FROM raw_listing)
SELECT coalesce(s.file_name, r.file_name) AS file_name, s.source_bytes, r.raw_bytes, r.raw_codec,
  CASE WHEN r.file_name IS NULL THEN 'missing'
       WHEN s.file_name IS NULL THEN 'extra'
       WHEN r.raw_bytes < s.source_bytes THEN 'partial'
       WHEN r.raw_codec IS NULL OR lower(r.raw_codec) <> 'snappy' THEN 'needs_recompress'
       ELSE 'ok' END AS state
FROM src s FULL OUTER JOIN raw r ON s.file_name = r.file_name
