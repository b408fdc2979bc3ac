-- Keys where loans and the replay of their change log at 2025-03-01 UTC differ.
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
), j AS (
  SELECT COALESCE(s.id, r.id) AS id,
         CASE WHEN r.id IS NULL THEN 'source_only' WHEN s.id IS NULL THEN 'replica_only' ELSE 'changed' END AS kind,
         list_filter([CASE WHEN s.created_at IS DISTINCT FROM r.created_at THEN 'created_at' END, CASE WHEN s.updated_at IS DISTINCT FROM r.updated_at THEN 'updated_at' END, CASE WHEN s.user_id IS DISTINCT FROM r.user_id THEN 'user_id' END, CASE WHEN s.product_id IS DISTINCT FROM r.product_id THEN 'product_id' END, CASE WHEN s.interest_rate IS DISTINCT FROM r.interest_rate THEN 'interest_rate' END, CASE WHEN s.amount IS DISTINCT FROM r.amount THEN 'amount' END, CASE WHEN s.interest IS DISTINCT FROM r.interest THEN 'interest' END, CASE WHEN s.duration IS DISTINCT FROM r.duration THEN 'duration' END, CASE WHEN s.first_due_date IS DISTINCT FROM r.first_due_date THEN 'first_due_date' END, CASE WHEN s.last_due_date IS DISTINCT FROM r.last_due_date THEN 'last_due_date' END, CASE WHEN s.is_paid_off IS DISTINCT FROM r.is_paid_off THEN 'is_paid_off' END, CASE WHEN s.note IS DISTINCT FROM r.note THEN 'note' END], lambda x: x IS NOT NULL) AS d
  FROM loans s FULL OUTER JOIN replay r ON s.id = r.id
)
SELECT id, kind, CASE WHEN kind = 'changed' THEN d END AS columns FROM j
WHERE kind <> 'changed' OR len(d) > 0
