-- Ranges of 100 ids in which loans and the replay of their change log at 2025-03-01 UTC differ.
WITH replay AS (
WITH ev AS (
  SELECT DISTINCT * FROM loan_changes
  WHERE (id IS NOT NULL OR __m_op = 'T') AND __tx_commit_ts <= TIMESTAMPTZ '2025-03-01 00:00:00+00'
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
), j AS (
  SELECT COALESCE(s.id, r.id) // 100 * 100 AS range_start, s.id AS sid, r.id AS rid,
         s.id IS NOT NULL AND r.id IS NOT NULL
         AND (s.created_at IS DISTINCT FROM r.created_at OR s.updated_at IS DISTINCT FROM r.updated_at OR s.user_id IS DISTINCT FROM r.user_id OR s.product_id IS DISTINCT FROM r.product_id OR s.interest_rate IS DISTINCT FROM r.interest_rate OR s.amount IS DISTINCT FROM r.amount OR s.interest IS DISTINCT FROM r.interest OR s.duration IS DISTINCT FROM r.duration OR s.first_due_date IS DISTINCT FROM r.first_due_date OR s.last_due_date IS DISTINCT FROM r.last_due_date OR s.is_paid_off IS DISTINCT FROM r.is_paid_off OR s.note IS DISTINCT FROM r.note) AS changed
  FROM loans s FULL OUTER JOIN replay r ON s.id = r.id
), counted AS (
  SELECT range_start, COUNT(sid) AS source_rows, COUNT(rid) AS replica_rows,
         COUNT(*) FILTER (WHERE rid IS NULL) AS inserted,
         COUNT(*) FILTER (WHERE changed) AS updated,
         COUNT(*) FILTER (WHERE sid IS NULL) AS deleted
  FROM j GROUP BY range_start
)
SELECT * FROM counted WHERE inserted + updated + deleted > 0
