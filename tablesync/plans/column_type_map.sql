-- Warehouse and Spark type of every catalog column.
SELECT table_catalog, table_schema, table_name, column_name,
       CASE data_type WHEN 'smallint' THEN 'INT64' WHEN 'integer' THEN 'INT64' WHEN 'bigint' THEN 'INT64' WHEN 'time with time zone' THEN 'STRING' WHEN 'time without time zone' THEN 'TIME' WHEN 'timestamp with time zone' THEN 'TIMESTAMP' WHEN 'timestamp without time zone' THEN 'DATETIME' WHEN 'date' THEN 'DATE' WHEN 'numeric' THEN 'FLOAT64' WHEN 'double precision' THEN 'FLOAT64' WHEN 'boolean' THEN 'BOOL' WHEN 'json' THEN 'JSON' WHEN 'jsonb' THEN 'JSON' ELSE 'STRING' END AS warehouse_type,
       CASE data_type WHEN 'smallint' THEN 'bigint' WHEN 'integer' THEN 'bigint' WHEN 'bigint' THEN 'bigint' WHEN 'time with time zone' THEN 'string' WHEN 'time without time zone' THEN 'string' WHEN 'timestamp with time zone' THEN 'timestamp' WHEN 'timestamp without time zone' THEN 'timestamp_ntz' WHEN 'date' THEN 'date' WHEN 'numeric' THEN 'decimal(38,9)' WHEN 'double precision' THEN 'double' WHEN 'boolean' THEN 'boolean' WHEN 'json' THEN 'string' WHEN 'jsonb' THEN 'string' ELSE 'string' END AS spark_type
FROM catalog_columns
