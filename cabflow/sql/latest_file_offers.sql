SELECT file_name, period_year, period_month, fetch_id, fetched_at, http_status, size_bytes, codec, attempts, ok FROM (
  SELECT *,
    count(*) OVER (PARTITION BY file_name) AS attempts,
    coalesce(bool_or(http_status = 200) OVER (PARTITION BY file_name), false) AS ok,
    row_number() OVER (PARTITION BY file_name
                       ORDER BY coalesce(http_status = 200, false) DESC, fetched_at DESC, fetch_id DESC) AS rn
  FROM source_files)
WHERE rn = 1
