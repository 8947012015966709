-- needs: spark_column_types
WITH cur AS (SELECT column_name, data_type FROM spark_column_types WHERE table_name = 'trip_records'),
     leg AS (SELECT column_name, data_type FROM spark_column_types WHERE table_name = 'legacy_trip_records')
SELECT coalesce(c.column_name, l.column_name) AS column_name, c.data_type AS current_type, l.data_type AS legacy_type,
  CASE WHEN l.column_name IS NULL THEN 'missing_in_legacy'
       WHEN c.column_name IS NULL THEN 'missing_in_current'
       WHEN c.data_type <> l.data_type THEN 'retyped'
       WHEN c.column_name <> l.column_name THEN 'renamed'
       ELSE 'same' END AS drift
FROM cur c FULL OUTER JOIN leg l ON lower(c.column_name) = lower(l.column_name)
