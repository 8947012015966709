-- needs: processed_partitions
WITH before AS (SELECT DISTINCT partition_spec FROM catalog_partitions WHERE table_name = 'processed_trips')
SELECT coalesce(b.partition_spec, d.partition) AS partition_spec,
  CASE WHEN b.partition_spec IS NULL THEN 'add' WHEN d.partition IS NULL THEN 'drop' ELSE 'keep' END AS action
FROM before b FULL OUTER JOIN processed_partitions d ON b.partition_spec = d.partition
