-- needs: processed_trips
WITH zones AS (
  SELECT PULocationID AS zone FROM processed_trips WHERE PULocationID IS NOT NULL
  UNION SELECT DOLocationID FROM processed_trips WHERE DOLocationID IS NOT NULL),
departing AS (SELECT PULocationID AS zone, hour(tpep_pickup_datetime) AS hour, count(*) AS n FROM processed_trips GROUP BY ALL),
arriving AS (SELECT DOLocationID AS zone, hour(tpep_dropoff_datetime) AS hour, count(*) AS n FROM processed_trips GROUP BY ALL),
balance AS (
  SELECT z.zone, h.hour, coalesce(d.n, 0) AS departures, coalesce(a.n, 0) AS arrivals
  FROM zones z CROSS JOIN (SELECT unnest(range(24)) AS hour) h
  LEFT JOIN departing d ON d.zone = z.zone AND d.hour = h.hour
  LEFT JOIN arriving a ON a.zone = z.zone AND a.hour = h.hour)
SELECT zone, hour, departures, arrivals, arrivals - departures AS net,
  sum(arrivals - departures) OVER (PARTITION BY zone ORDER BY hour) AS running_net
FROM balance
