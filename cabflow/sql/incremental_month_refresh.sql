-- needs: processed_trips
SELECT {processed_columns} FROM processed_trips
