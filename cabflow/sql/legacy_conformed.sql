-- Older-layout trips under the current schema: names matched ignoring case, whole
-- in-range values narrowed, anything else NULL, no cbd_congestion_fee.
SELECT
  CASE WHEN VendorID BETWEEN -2147483648 AND 2147483647 THEN CAST(VendorID AS INTEGER) END AS VendorID,
  tpep_pickup_datetime, tpep_dropoff_datetime,
  CASE WHEN passenger_count % 1 = 0 AND abs(passenger_count) < 9.2e18 THEN CAST(passenger_count AS BIGINT) END
    AS passenger_count,
  trip_distance,
  CASE WHEN RatecodeID % 1 = 0 AND abs(RatecodeID) < 9.2e18 THEN CAST(RatecodeID AS BIGINT) END AS RatecodeID,
  store_and_fwd_flag,
  CASE WHEN PULocationID BETWEEN -2147483648 AND 2147483647 THEN CAST(PULocationID AS INTEGER) END AS PULocationID,
  CASE WHEN DOLocationID BETWEEN -2147483648 AND 2147483647 THEN CAST(DOLocationID AS INTEGER) END AS DOLocationID,
  payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
  congestion_surcharge, airport_fee AS Airport_fee, CAST(NULL AS DOUBLE) AS cbd_congestion_fee, source_file
FROM legacy_trip_records
