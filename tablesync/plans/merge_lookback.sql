-- Replica after two daily runs, the second re-merging one day before its previous cutoff.
WITH s1_r AS (
  SELECT *, CASE WHEN __m_op = 'B' THEN 0 ELSE 1 END AS rk FROM (SELECT DISTINCT * FROM loan_changes WHERE __tx_commit_ts <= TIMESTAMPTZ '2025-02-01 00:00:00+00' AND __m_send_ts <= TIMESTAMPTZ '2025-02-01 07:00:00+00')
), s1_b AS (
  SELECT __tx_commit_ts AS bts, __tx_id AS btx, __m_ord AS bord FROM s1_r WHERE __m_op = 'T'
  ORDER BY 1 DESC, 2 DESC, 3 DESC LIMIT 1
), s1_k AS (
  SELECT x.* FROM s1_r x LEFT JOIN s1_b ON TRUE
  WHERE x.__m_op <> 'T' AND (s1_b.bts IS NULL OR (x.__tx_commit_ts, x.__tx_id, x.__m_ord, x.rk) > (s1_b.bts, s1_b.btx, s1_b.bord, 1))
), s1_l AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY __tx_commit_ts DESC, __tx_id DESC, __m_ord DESC, rk DESC) AS rn FROM s1_k
), s1 AS (SELECT * FROM s1_l WHERE rn = 1),
w_r AS (
  SELECT *, CASE WHEN __m_op = 'B' THEN 0 ELSE 1 END AS rk FROM (SELECT DISTINCT * FROM loan_changes WHERE __tx_commit_ts > TIMESTAMPTZ '2025-01-31 00:00:00+00' AND __tx_commit_ts <= TIMESTAMPTZ '2025-02-02 00:00:00+00' AND __m_send_ts <= TIMESTAMPTZ '2025-02-02 07:00:00+00')
), w_b AS (
  SELECT __tx_commit_ts AS bts, __tx_id AS btx, __m_ord AS bord FROM w_r WHERE __m_op = 'T'
  ORDER BY 1 DESC, 2 DESC, 3 DESC LIMIT 1
), w_k AS (
  SELECT x.* FROM w_r x LEFT JOIN w_b ON TRUE
  WHERE x.__m_op <> 'T' AND (w_b.bts IS NULL OR (x.__tx_commit_ts, x.__tx_id, x.__m_ord, x.rk) > (w_b.bts, w_b.btx, w_b.bord, 1))
), w_l AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY __tx_commit_ts DESC, __tx_id DESC, __m_ord DESC, rk DESC) AS rn FROM w_k
), w AS (SELECT * FROM w_l WHERE rn = 1)
SELECT id, created_at, updated_at, user_id, product_id, interest_rate, amount, interest, duration, first_due_date, last_due_date, is_paid_off, note FROM s1 WHERE __m_op IN ('I', 'U') AND NOT EXISTS (SELECT 1 FROM w WHERE w.id IS NOT DISTINCT FROM s1.id)
UNION ALL
SELECT id, created_at, updated_at, user_id, product_id, interest_rate, amount, interest, duration, first_due_date, last_due_date, is_paid_off, note FROM w WHERE __m_op IN ('I', 'U')
