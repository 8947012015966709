-- needs: valid_coded
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
  CAST(list_sort(list_distinct(list(VendorID) FILTER (WHERE VendorID IS NOT NULL))) AS INTEGER[]) AS vendors,
  count(*) AS rows
FROM valid_coded
GROUP BY tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID
HAVING count(DISTINCT VendorID) >= 2
