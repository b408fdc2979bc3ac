-- Replica after merging (2025-01-20, 2025-02-01]: the replay of every event up to 2025-02-01 UTC.
WITH ev AS (
  SELECT DISTINCT * FROM loan_changes
  WHERE __tx_commit_ts <= TIMESTAMPTZ '2025-02-01 00:00:00+00'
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
