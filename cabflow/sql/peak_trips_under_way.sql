-- needs: processed_trips
WITH trips AS (
  SELECT tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b, 1 AS n FROM processed_trips),
instants AS (
  SELECT DISTINCT a AS moment FROM trips
  UNION SELECT CAST(CAST(a AS DATE) AS TIMESTAMP) FROM trips),
started AS (SELECT a AS moment, sum(count(*)) OVER (ORDER BY a) AS n FROM trips GROUP BY a),
ended AS (SELECT b AS moment, sum(count(*)) OVER (ORDER BY b) AS n FROM trips GROUP BY b),
under_way AS (
  SELECT i.moment, coalesce(s.n, 0) - coalesce(e.n, 0) AS n
  FROM instants i ASOF LEFT JOIN started s ON i.moment >= s.moment ASOF LEFT JOIN ended e ON i.moment >= e.moment)
SELECT CAST(moment AS DATE) AS pickup_date, CAST(n AS BIGINT) AS peak_trips, moment AS peak_at FROM under_way
QUALIFY row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY n DESC, moment) = 1
