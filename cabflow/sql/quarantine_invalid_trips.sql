-- needs: raw_numbered, deduplicated_coded
WITH flagged AS (
  SELECT *,
    NOT coalesce(trip_distance > 0, false) AS bad_distance,
    NOT coalesce(fare_amount > 0, false) AS bad_fare,
    NOT coalesce(tpep_dropoff_datetime > tpep_pickup_datetime, false) AS bad_time,
    NOT coalesce(passenger_count <> 0, false) AS bad_passengers
  FROM raw_numbered)
SELECT {raw_columns},
  CASE WHEN bad_distance OR bad_fare OR bad_time OR bad_passengers THEN
    list_filter([CASE WHEN bad_distance THEN 'distance' END,
                 CASE WHEN bad_fare THEN 'fare' END,
                 CASE WHEN bad_time THEN 'time_order' END,
                 CASE WHEN bad_passengers THEN 'passengers' END], lambda x: x IS NOT NULL)
  ELSE ['duplicate'] END AS reasons
FROM flagged
WHERE row_pos NOT IN (SELECT row_pos FROM deduplicated_coded)
