-- needs: processed_trips
WITH r AS (SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year, count(*) AS raw_rows
           FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1),
     p AS (SELECT pickup_year, count(*) AS processed_rows FROM processed_trips GROUP BY 1)
SELECT r.pickup_year, r.raw_rows, coalesce(p.processed_rows, 0) AS processed_rows
FROM r LEFT JOIN p USING (pickup_year) ORDER BY 1
