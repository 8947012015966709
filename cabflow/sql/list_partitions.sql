-- needs: processed_partitions
SELECT partition FROM processed_partitions
