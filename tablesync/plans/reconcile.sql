-- Loans against the replay of their change log at 2025-03-01 UTC, column by column.
WITH replay AS (
WITH ev AS (
  SELECT DISTINCT * FROM loan_changes
  WHERE __tx_commit_ts <= TIMESTAMPTZ '2025-03-01 00:00:00+00'
), r AS (
  SELECT *, CASE WHEN __m_op = 'B' THEN 0 ELSE 1 END AS rk FROM ev
), b AS (
  SELECT __tx_commit_ts AS bts, __tx_id AS btx, __m_ord AS bord FROM r WHERE __m_op = 'T'
  ORDER BY 1 DESC, 2 DESC, 3 DESC LIMIT 1
), kept AS (
  SELECT r.* FROM r LEFT JOIN b ON TRUE
  WHERE r.__m_op <> 'T' AND (b.bts IS NULL
     OR (r.__tx_commit_ts, r.__tx_id, r.__m_ord, r.rk) > (b.bts, b.btx, b.bord, 1))
), last AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY __tx_commit_ts DESC, __tx_id DESC, __m_ord DESC, rk DESC) AS rn
  FROM kept
)
SELECT id, created_at, updated_at, user_id, product_id, interest_rate, amount, interest, duration,
       first_due_date, last_due_date, is_paid_off, note
FROM last WHERE rn = 1 AND __m_op IN ('I', 'U')
), a AS (SELECT 'created_at' AS column, CAST(AVG(CAST(floor(epoch(created_at)) AS DECIMAL(38,9))) AS DOUBLE) AS a_avg, (SELECT COUNT(*) FROM loans) AS a_rows FROM loans UNION ALL SELECT 'updated_at' AS column, CAST(AVG(CAST(floor(epoch(updated_at)) AS DECIMAL(38,9))) AS DOUBLE) AS a_avg, (SELECT COUNT(*) FROM loans) AS a_rows FROM loans UNION ALL SELECT 'user_id' AS column, CAST(AVG(CAST(user_id AS DECIMAL(38,9))) AS DOUBLE) AS a_avg, (SELECT COUNT(*) FROM loans) AS a_rows FROM loans UNION ALL SELECT 'product_id' AS column, CAST(AVG(CAST(product_id AS DECIMAL(38,9))) AS DOUBLE) AS a_avg, (SELECT COUNT(*) FROM loans) AS a_rows FROM loans UNION ALL SELECT 'interest_rate' AS column, CAST(AVG(CAST(interest_rate AS DECIMAL(38,9))) AS DOUBLE) AS a_avg, (SELECT COUNT(*) FROM loans) AS a_rows FROM loans UNION ALL SELECT 'amount' AS column, CAST(AVG(CAST(amount AS DECIMAL(38,9))) AS DOUBLE) AS a_avg, (SELECT COUNT(*) FROM loans) AS a_rows FROM loans UNION ALL SELECT 'interest' AS column, CAST(AVG(CAST(interest AS DECIMAL(38,9))) AS DOUBLE) AS a_avg, (SELECT COUNT(*) FROM loans) AS a_rows FROM loans UNION ALL SELECT 'duration' AS column, CAST(AVG(CAST(duration AS DECIMAL(38,9))) AS DOUBLE) AS a_avg, (SELECT COUNT(*) FROM loans) AS a_rows FROM loans UNION ALL SELECT 'first_due_date' AS column, CAST(AVG(CAST(epoch(CAST(first_due_date AS TIMESTAMP)) AS DECIMAL(38,9))) AS DOUBLE) AS a_avg, (SELECT COUNT(*) FROM loans) AS a_rows FROM loans UNION ALL SELECT 'last_due_date' AS column, CAST(AVG(CAST(epoch(CAST(last_due_date AS TIMESTAMP)) AS DECIMAL(38,9))) AS DOUBLE) AS a_avg, (SELECT COUNT(*) FROM loans) AS a_rows FROM loans UNION ALL SELECT 'is_paid_off' AS column, CAST(AVG(CAST(CASE WHEN is_paid_off THEN 1 WHEN NOT is_paid_off THEN 0 END AS DECIMAL(38,9))) AS DOUBLE) AS a_avg, (SELECT COUNT(*) FROM loans) AS a_rows FROM loans UNION ALL SELECT 'note' AS column, CAST(AVG(CAST(length(note) AS DECIMAL(38,9))) AS DOUBLE) AS a_avg, (SELECT COUNT(*) FROM loans) AS a_rows FROM loans), b AS (SELECT 'created_at' AS column, CAST(AVG(CAST(floor(epoch(created_at)) AS DECIMAL(38,9))) AS DOUBLE) AS b_avg, (SELECT COUNT(*) FROM replay) AS b_rows FROM replay UNION ALL SELECT 'updated_at' AS column, CAST(AVG(CAST(floor(epoch(updated_at)) AS DECIMAL(38,9))) AS DOUBLE) AS b_avg, (SELECT COUNT(*) FROM replay) AS b_rows FROM replay UNION ALL SELECT 'user_id' AS column, CAST(AVG(CAST(user_id AS DECIMAL(38,9))) AS DOUBLE) AS b_avg, (SELECT COUNT(*) FROM replay) AS b_rows FROM replay UNION ALL SELECT 'product_id' AS column, CAST(AVG(CAST(product_id AS DECIMAL(38,9))) AS DOUBLE) AS b_avg, (SELECT COUNT(*) FROM replay) AS b_rows FROM replay UNION ALL SELECT 'interest_rate' AS column, CAST(AVG(CAST(interest_rate AS DECIMAL(38,9))) AS DOUBLE) AS b_avg, (SELECT COUNT(*) FROM replay) AS b_rows FROM replay UNION ALL SELECT 'amount' AS column, CAST(AVG(CAST(amount AS DECIMAL(38,9))) AS DOUBLE) AS b_avg, (SELECT COUNT(*) FROM replay) AS b_rows FROM replay UNION ALL SELECT 'interest' AS column, CAST(AVG(CAST(interest AS DECIMAL(38,9))) AS DOUBLE) AS b_avg, (SELECT COUNT(*) FROM replay) AS b_rows FROM replay UNION ALL SELECT 'duration' AS column, CAST(AVG(CAST(duration AS DECIMAL(38,9))) AS DOUBLE) AS b_avg, (SELECT COUNT(*) FROM replay) AS b_rows FROM replay UNION ALL SELECT 'first_due_date' AS column, CAST(AVG(CAST(epoch(CAST(first_due_date AS TIMESTAMP)) AS DECIMAL(38,9))) AS DOUBLE) AS b_avg, (SELECT COUNT(*) FROM replay) AS b_rows FROM replay UNION ALL SELECT 'last_due_date' AS column, CAST(AVG(CAST(epoch(CAST(last_due_date AS TIMESTAMP)) AS DECIMAL(38,9))) AS DOUBLE) AS b_avg, (SELECT COUNT(*) FROM replay) AS b_rows FROM replay UNION ALL SELECT 'is_paid_off' AS column, CAST(AVG(CAST(CASE WHEN is_paid_off THEN 1 WHEN NOT is_paid_off THEN 0 END AS DECIMAL(38,9))) AS DOUBLE) AS b_avg, (SELECT COUNT(*) FROM replay) AS b_rows FROM replay UNION ALL SELECT 'note' AS column, CAST(AVG(CAST(length(note) AS DECIMAL(38,9))) AS DOUBLE) AS b_avg, (SELECT COUNT(*) FROM replay) AS b_rows FROM replay)
SELECT a.column, a.a_avg, b.b_avg, a.a_rows, b.b_rows, CAST(COALESCE(CASE WHEN round(a.a_avg, 6) = round(b.b_avg, 6) THEN 6 END, CASE WHEN round(a.a_avg, 5) = round(b.b_avg, 5) THEN 5 END, CASE WHEN round(a.a_avg, 4) = round(b.b_avg, 4) THEN 4 END, CASE WHEN round(a.a_avg, 3) = round(b.b_avg, 3) THEN 3 END, CASE WHEN round(a.a_avg, 2) = round(b.b_avg, 2) THEN 2 END, CASE WHEN round(a.a_avg, 1) = round(b.b_avg, 1) THEN 1 END, CASE WHEN round(a.a_avg, 0) = round(b.b_avg, 0) THEN 0 END) AS INTEGER) AS match_places,
       CASE WHEN COALESCE(CASE WHEN round(a.a_avg, 6) = round(b.b_avg, 6) THEN 6 END, CASE WHEN round(a.a_avg, 5) = round(b.b_avg, 5) THEN 5 END, CASE WHEN round(a.a_avg, 4) = round(b.b_avg, 4) THEN 4 END, CASE WHEN round(a.a_avg, 3) = round(b.b_avg, 3) THEN 3 END, CASE WHEN round(a.a_avg, 2) = round(b.b_avg, 2) THEN 2 END, CASE WHEN round(a.a_avg, 1) = round(b.b_avg, 1) THEN 1 END, CASE WHEN round(a.a_avg, 0) = round(b.b_avg, 0) THEN 0 END) IS NOT NULL OR (a.a_avg IS NULL AND b.b_avg IS NULL) THEN 'pass' ELSE 'fail' END AS status
FROM a JOIN b ON a.column = b.column
