-- needs: processed_trips
-- Partition directory names that the processed trips occupy.
SELECT DISTINCT 'pickup_year=' || pickup_year || '/pickup_month=' || pickup_month AS partition FROM processed_trips
