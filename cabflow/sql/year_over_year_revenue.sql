-- needs: multi_year_processed
WITH months AS (
  SELECT pickup_month, count(*) FILTER (pickup_year = 2025) AS total_rides, count(*) FILTER (pickup_year = 2024) AS previous_rides,
    coalesce(sum(total_amount) FILTER (pickup_year = 2025), 0) AS now, coalesce(sum(total_amount) FILTER (pickup_year = 2024), 0) AS before
  FROM multi_year_processed WHERE pickup_year IN (2024, 2025) GROUP BY pickup_month),
rounded AS (
  SELECT pickup_month, total_rides, previous_rides, {r2:now} AS total_amount, {r2:before} AS previous_amount FROM months)
SELECT pickup_month, total_rides, previous_rides, (total_rides - previous_rides) / nullif(previous_rides, 0) AS rides_change,
  total_amount, previous_amount, (total_amount - previous_amount) / nullif(previous_amount, 0) AS amount_change
FROM rounded
