-- Run report of the scheduled merge up to 2025-03-01 UTC for every control row.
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
st_r AS (
  SELECT *, CASE WHEN __m_op = 'B' THEN 0 ELSE 1 END AS rk FROM (SELECT DISTINCT * FROM loan_changes WHERE __tx_commit_ts <= TIMESTAMPTZ '2025-03-01 00:00:00+00')
), st_b AS (
  SELECT __tx_commit_ts AS bts, __tx_id AS btx, __m_ord AS bord FROM st_r WHERE __m_op = 'T'
  ORDER BY 1 DESC, 2 DESC, 3 DESC LIMIT 1
), st_k AS (
  SELECT x.* FROM st_r x LEFT JOIN st_b ON TRUE
  WHERE x.__m_op <> 'T' AND (st_b.bts IS NULL OR (x.__tx_commit_ts, x.__tx_id, x.__m_ord, x.rk) > (st_b.bts, st_b.btx, st_b.bord, 1))
), st_l AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY __tx_commit_ts DESC, __tx_id DESC, __m_ord DESC, rk DESC) AS rn FROM st_k
), st AS (SELECT * FROM st_l WHERE rn = 1),
c AS (
  SELECT m.*, tk.key_cols,
         CASE WHEN NOT m.is_active THEN 'inactive'
              WHEN tk.key_cols IS NULL THEN 'no_key'
              WHEN COALESCE(m.last_cutoff_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') >= TIMESTAMPTZ '2025-03-01 00:00:00+00' THEN 'up_to_date'
              WHEN NOT (m.database = 'lending' AND m.schema = 'public' AND m."table" = 'loan') THEN 'no_log'
              ELSE 'merged' END AS action
  FROM merge_control m LEFT JOIN tk ON tk.database = m.database AND tk.schema = m.schema AND tk."table" = m."table"
)
SELECT database, schema, "table", action,
       CASE WHEN action = 'merged' THEN (SELECT count(*) FROM st WHERE __m_op IN ('I', 'U')) END AS replica_rows,
       CASE WHEN action = 'merged' THEN TIMESTAMPTZ '2025-03-01 00:00:00+00' ELSE last_cutoff_ts END AS last_cutoff_ts
FROM c
