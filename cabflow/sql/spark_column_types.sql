-- Columns of the input tables with Spark's simple type names.
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
  CASE data_type
    WHEN 'INTEGER' THEN 'int'
    WHEN 'BIGINT' THEN 'bigint'
    WHEN 'DOUBLE' THEN 'double'
    WHEN 'VARCHAR' THEN 'string'
    WHEN 'BOOLEAN' THEN 'boolean'
    WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
    WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
    ELSE lower(data_type) END AS data_type
FROM information_schema.columns
