-- needs: processed_trips
SELECT pickup_year, pickup_month, payment_type, total_rides, {r2:total_amount} AS total_amount, {r2:avg_tip} AS avg_tip,
  CASE WHEN isnan(share) THEN share ELSE CAST(round(CAST(share AS DECIMAL(38,10)), 4) AS DOUBLE) END AS ride_share
FROM (
  SELECT pickup_year, pickup_month, payment_type, count(*) AS total_rides, sum(total_amount) AS total_amount,
         avg(tip_amount) AS avg_tip,
         count(*) / sum(count(*)) OVER (PARTITION BY pickup_year, pickup_month) AS share
  FROM processed_trips GROUP BY 1, 2, 3)
ORDER BY pickup_year, pickup_month, payment_type NULLS LAST
