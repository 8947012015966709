-- needs: valid_coded
-- First valid row per five-column trip key in table order; NULL keys group together.
SELECT * FROM valid_coded
QUALIFY row_number() OVER (
  PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID
  ORDER BY row_pos) = 1
