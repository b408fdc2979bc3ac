-- Proposed control rows for every replicable source table.
WITH keys AS (
  SELECT i.datname, regexp_replace(regexp_replace(i.indrelname, '^"(.*)"$', '\1'), '"\."', '.') AS rel,
         list(a.attname ORDER BY a.attnum) AS key_cols
  FROM catalog_indexes i JOIN catalog_attributes a
    ON a.datname = i.datname AND a.attrelid = i.indrelid AND list_contains(i.indkey, a.attnum)
   AND NOT a.attisdropped AND a.attnum > 0
  WHERE i.indisprimary GROUP BY i.datname, i.indrelname, i.indexrelid
), tables AS (
  SELECT DISTINCT table_catalog AS database, table_schema AS schema, table_name AS "table" FROM catalog_columns
), tk AS (
  SELECT t.*, k.key_cols FROM tables t LEFT JOIN keys k
    ON k.datname = t.database AND k.rel = CASE WHEN t.schema = 'public' THEN t."table" ELSE t.schema || '.' || t."table" END
),
cols AS (
  SELECT c.*, tk.key_cols FROM catalog_columns c
  JOIN tk ON tk.database = c.table_catalog AND tk.schema = c.table_schema AND tk."table" = c.table_name
  WHERE c.table_type <> 'VIEW' AND c.table_schema NOT IN ('pg_catalog', 'information_schema')
), nk AS (
  SELECT * FROM cols WHERE key_cols IS NULL OR NOT list_contains(key_cols, column_name)
)
SELECT t.table_catalog AS database, t.table_schema AS schema, t.table_name AS "table",
       (SELECT column_name FROM nk WHERE nk.table_catalog = t.table_catalog AND nk.table_schema = t.table_schema
          AND nk.table_name = t.table_name AND nk.data_type = 'timestamp with time zone'
        ORDER BY ordinal_position LIMIT 1) AS partition_col,
       t.key_cols AS cluster_cols,
       COALESCE((SELECT list(column_name ORDER BY ordinal_position) FROM (
          SELECT * FROM nk WHERE nk.table_catalog = t.table_catalog AND nk.table_schema = t.table_schema
            AND nk.table_name = t.table_name ORDER BY ordinal_position LIMIT 3)), []) AS validate_cols
FROM (SELECT DISTINCT table_catalog, table_schema, table_name, key_cols FROM cols) t
