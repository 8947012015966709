-- The month each source file covers, one row per file name.
SELECT file_name, min(period_year) AS period_year, min(period_month) AS period_month FROM source_files GROUP BY file_name
