-- needs: spark_column_types
SELECT position, column_name, data_type, true AS nullable
FROM spark_column_types WHERE table_name = 'trip_records'
