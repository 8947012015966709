-- needs: processed_trips
SELECT PULocationID, count(*) AS total_pickups FROM processed_trips
GROUP BY PULocationID ORDER BY total_pickups DESC, PULocationID NULLS LAST
