-- needs: processed_trips
WITH reversals AS (SELECT * FROM trip_records WHERE fare_amount < 0),
trips AS (
  SELECT p.pickup_year, p.pickup_month, p.total_amount AS amount, EXISTS (
    SELECT 1 FROM reversals r
    WHERE r.VendorID IS NOT DISTINCT FROM p.VendorID AND r.tpep_pickup_datetime IS NOT DISTINCT FROM p.tpep_pickup_datetime
      AND r.tpep_dropoff_datetime IS NOT DISTINCT FROM p.tpep_dropoff_datetime
      AND r.PULocationID IS NOT DISTINCT FROM p.PULocationID AND r.DOLocationID IS NOT DISTINCT FROM p.DOLocationID) AS reversed
  FROM processed_trips p),
unmatched AS (
  SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, total_amount AS amount
  FROM reversals r WHERE NOT EXISTS (
    SELECT 1 FROM processed_trips p
    WHERE r.VendorID IS NOT DISTINCT FROM p.VendorID AND r.tpep_pickup_datetime IS NOT DISTINCT FROM p.tpep_pickup_datetime
      AND r.tpep_dropoff_datetime IS NOT DISTINCT FROM p.tpep_dropoff_datetime
      AND r.PULocationID IS NOT DISTINCT FROM p.PULocationID AND r.DOLocationID IS NOT DISTINCT FROM p.DOLocationID)),
figures AS (
  SELECT pickup_year, pickup_month, count(reversed) AS total_rides, coalesce(sum(amount) FILTER (reversed IS NOT NULL), 0.0) AS a,
    count(*) FILTER (reversed) AS reversed_rides, coalesce(sum(amount) FILTER (reversed), 0.0) AS b,
    coalesce(sum(amount) FILTER (NOT reversed), 0.0) AS c,
    count(*) FILTER (reversed IS NULL) AS unmatched_reversals, coalesce(sum(amount) FILTER (reversed IS NULL), 0.0) AS d
  FROM (FROM trips UNION ALL SELECT *, NULL FROM unmatched) GROUP BY ALL)
SELECT pickup_year, pickup_month, total_rides, {r2:a} AS total_amount, reversed_rides, {r2:b} AS reversed_amount,
  {r2:c} AS net_amount, unmatched_reversals, {r2:d} AS unmatched_amount
FROM figures
