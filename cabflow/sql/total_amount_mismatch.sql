SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, source_file, total_amount,
  {r2:parts} AS parts, {r2:difference} AS difference
FROM (
  SELECT *, total_amount - parts AS difference FROM (
    SELECT *, coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)
              + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0)
              + coalesce(Airport_fee, 0) + coalesce(cbd_congestion_fee, 0) AS parts
    FROM trip_records))
WHERE total_amount IS NOT NULL AND fare_amount IS NOT NULL
  AND CASE WHEN isnan(difference) OR isinf(difference) THEN true
           ELSE abs(CAST(difference AS DECIMAL(38,10))) > 0.005 END
