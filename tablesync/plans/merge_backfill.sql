-- Per missed day from 2025-01-21 to 2025-03-01: replica rows, keys inserted and deleted.
WITH days AS (
  SELECT d FROM generate_series(TIMESTAMPTZ '2025-01-20 00:00:00+00', TIMESTAMPTZ '2025-03-01 00:00:00+00', INTERVAL 1 DAY) t(d)
), r AS (
  SELECT *, CASE WHEN __m_op = 'B' THEN 0 ELSE 1 END AS rk FROM (SELECT DISTINCT * FROM loan_changes)
), e AS (SELECT days.d, r.* FROM days JOIN r ON r.__tx_commit_ts <= days.d),
b AS (
  SELECT d, __tx_commit_ts AS bts, __tx_id AS btx, __m_ord AS bord FROM (
    SELECT *, row_number() OVER (PARTITION BY d ORDER BY __tx_commit_ts DESC, __tx_id DESC, __m_ord DESC) AS n
    FROM e WHERE __m_op = 'T') WHERE n = 1
), k AS (
  SELECT e.* FROM e LEFT JOIN b ON b.d = e.d
  WHERE e.__m_op <> 'T' AND (b.bts IS NULL OR (e.__tx_commit_ts, e.__tx_id, e.__m_ord, e.rk) > (b.bts, b.btx, b.bord, 1))
), l AS (
  SELECT d, id, __m_op, row_number() OVER (PARTITION BY d, id ORDER BY __tx_commit_ts DESC, __tx_id DESC, __m_ord DESC, rk DESC) AS rn FROM k
), live AS (SELECT d, id FROM l WHERE rn = 1 AND __m_op IN ('I', 'U'))
SELECT days.d AS cutoff,
       (SELECT count(*) FROM live WHERE live.d = days.d) AS replica_rows,
       (SELECT count(*) FROM live a WHERE a.d = days.d AND NOT EXISTS (SELECT 1 FROM live p WHERE p.d = days.d - INTERVAL 1 DAY AND p.id IS NOT DISTINCT FROM a.id)) AS inserted,
       (SELECT count(*) FROM live p WHERE p.d = days.d - INTERVAL 1 DAY AND NOT EXISTS (SELECT 1 FROM live a WHERE a.d = days.d AND a.id IS NOT DISTINCT FROM p.id)) AS deleted
FROM days WHERE days.d > TIMESTAMPTZ '2025-01-20 00:00:00+00'
