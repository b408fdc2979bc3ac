-- Validation columns of the loan table: source averages against the replay at 2025-03-01 UTC.
WITH st_r AS (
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
live AS (SELECT * FROM st WHERE __m_op IN ('I', 'U')),
a AS (SELECT 'created_at' AS column, CAST(AVG(CAST(floor(epoch(created_at)) AS DECIMAL(38,9))) AS DOUBLE) AS source_avg, (SELECT count(*) FROM loans) AS source_rows FROM loans UNION ALL SELECT 'updated_at' AS column, CAST(AVG(CAST(floor(epoch(updated_at)) AS DECIMAL(38,9))) AS DOUBLE) AS source_avg, (SELECT count(*) FROM loans) AS source_rows FROM loans UNION ALL SELECT 'user_id' AS column, CAST(AVG(CAST(user_id AS DECIMAL(38,9))) AS DOUBLE) AS source_avg, (SELECT count(*) FROM loans) AS source_rows FROM loans), b AS (SELECT 'created_at' AS column, CAST(AVG(CAST(floor(epoch(created_at)) AS DECIMAL(38,9))) AS DOUBLE) AS log_avg, (SELECT count(*) FROM live) AS log_rows FROM live UNION ALL SELECT 'updated_at' AS column, CAST(AVG(CAST(floor(epoch(updated_at)) AS DECIMAL(38,9))) AS DOUBLE) AS log_avg, (SELECT count(*) FROM live) AS log_rows FROM live UNION ALL SELECT 'user_id' AS column, CAST(AVG(CAST(user_id AS DECIMAL(38,9))) AS DOUBLE) AS log_avg, (SELECT count(*) FROM live) AS log_rows FROM live)
SELECT 'lending' AS database, 'public' AS schema, 'loan' AS "table", a.column, a.source_avg, b.log_avg, a.source_rows, b.log_rows,
       CAST(COALESCE(CASE WHEN round(a.source_avg, 6) = round(b.log_avg, 6) THEN 6 END, CASE WHEN round(a.source_avg, 5) = round(b.log_avg, 5) THEN 5 END, CASE WHEN round(a.source_avg, 4) = round(b.log_avg, 4) THEN 4 END, CASE WHEN round(a.source_avg, 3) = round(b.log_avg, 3) THEN 3 END, CASE WHEN round(a.source_avg, 2) = round(b.log_avg, 2) THEN 2 END, CASE WHEN round(a.source_avg, 1) = round(b.log_avg, 1) THEN 1 END, CASE WHEN round(a.source_avg, 0) = round(b.log_avg, 0) THEN 0 END) AS INTEGER) AS match_places,
       CASE WHEN COALESCE(CASE WHEN round(a.source_avg, 6) = round(b.log_avg, 6) THEN 6 END, CASE WHEN round(a.source_avg, 5) = round(b.log_avg, 5) THEN 5 END, CASE WHEN round(a.source_avg, 4) = round(b.log_avg, 4) THEN 4 END, CASE WHEN round(a.source_avg, 3) = round(b.log_avg, 3) THEN 3 END, CASE WHEN round(a.source_avg, 2) = round(b.log_avg, 2) THEN 2 END, CASE WHEN round(a.source_avg, 1) = round(b.log_avg, 1) THEN 1 END, CASE WHEN round(a.source_avg, 0) = round(b.log_avg, 0) THEN 0 END) IS NOT NULL OR (a.source_avg IS NULL AND b.log_avg IS NULL) THEN 'pass' ELSE 'fail' END AS status
FROM a JOIN b ON a.column = b.column
