-- needs: processed_documented
WITH trips AS (FROM processed_documented WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL),
small AS (
  SELECT PULocationID, DOLocationID, tpep_pickup_datetime AS t, coalesce(t - lag(t) OVER route > INTERVAL 5 MINUTE, true) AS apart
  FROM trips WHERE passenger_count IN (1, 2)
  WINDOW route AS (PARTITION BY PULocationID, DOLocationID ORDER BY tpep_pickup_datetime)),
runs AS (
  SELECT PULocationID, DOLocationID, sum(CAST(apart AS INTEGER)) OVER (
    PARTITION BY PULocationID, DOLocationID ORDER BY t ROWS UNBOUNDED PRECEDING) AS run FROM small),
pairs AS (SELECT PULocationID, count(*) // 2 AS n FROM runs GROUP BY PULocationID, DOLocationID, run),
saved AS (SELECT PULocationID, sum(n) AS n FROM pairs GROUP BY ALL),
total AS (SELECT PULocationID, count(*) AS n FROM trips GROUP BY ALL)
SELECT PULocationID, t.n AS total_rides, CAST(coalesce(s.n, 0) AS BIGINT) AS saved_rides, coalesce(s.n, 0) / t.n AS saved_share
FROM total t LEFT JOIN saved s USING (PULocationID)
