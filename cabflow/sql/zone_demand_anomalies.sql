-- needs: processed_trips
WITH found AS (
  SELECT PULocationID, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS n
  FROM processed_trips WHERE pickup_year = 2025 AND PULocationID IS NOT NULL GROUP BY ALL),
counts AS (
  SELECT z.PULocationID, d.pickup_date, coalesce(f.n, 0) AS pickups
  FROM (SELECT DISTINCT PULocationID FROM found) z
  CROSS JOIN (SELECT CAST(unnest(range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY)) AS DATE) AS pickup_date) d
  LEFT JOIN found f ON f.PULocationID = z.PULocationID AND f.pickup_date = d.pickup_date),
judged AS (
  SELECT c.PULocationID, c.pickup_date, c.pickups, median(e.pickups) AS usual
  FROM counts c JOIN counts e ON e.PULocationID = c.PULocationID
    AND c.pickup_date - e.pickup_date BETWEEN 7 AND 56 AND (c.pickup_date - e.pickup_date) % 7 = 0
  WHERE c.pickup_date >= DATE '2025-02-26' GROUP BY ALL)
SELECT PULocationID, pickup_date, pickups, usual, CASE WHEN pickups > usual THEN 'high' ELSE 'low' END AS direction
FROM judged WHERE (pickups - usual) * (pickups - usual) > 9 * greatest(usual, 1)
