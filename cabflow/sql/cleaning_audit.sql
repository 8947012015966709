-- needs: processed_trips, processed_documented
WITH n AS (SELECT count(*) AS raw_rows FROM trip_records),
     k AS (SELECT 'as_coded' AS rules, count(*) AS kept_rows FROM processed_trips
           UNION ALL
           SELECT 'as_documented', count(*) FROM processed_documented)
SELECT rules, raw_rows, kept_rows, raw_rows - kept_rows AS removed_rows FROM k, n
