-- needs: processed_trips
SELECT pickup_time_of_day, CAST(rank AS INTEGER) AS rank, PULocationID, total_pickups FROM (
  SELECT pickup_time_of_day, PULocationID, count(*) AS total_pickups,
         row_number() OVER (PARTITION BY pickup_time_of_day ORDER BY count(*) DESC, PULocationID) AS rank
  FROM processed_trips WHERE PULocationID IS NOT NULL GROUP BY 1, 2)
WHERE rank <= 10
