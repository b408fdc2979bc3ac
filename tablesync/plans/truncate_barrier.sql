-- Events up to 2025-03-01 UTC strictly after the latest truncate, copies kept.
WITH ev AS (
  SELECT *, CASE WHEN __m_op = 'B' THEN 0 ELSE 1 END AS rk FROM loan_changes
  WHERE __tx_commit_ts <= TIMESTAMPTZ '2025-03-01 00:00:00+00'
), b AS (
  SELECT __tx_commit_ts AS bts, __tx_id AS btx, __m_ord AS bord FROM ev WHERE __m_op = 'T'
  ORDER BY 1 DESC, 2 DESC, 3 DESC LIMIT 1
)
SELECT __m_op, __m_ord, __m_lsn, __m_send_ts, __m_size, __m_wal_end, __tx_lsn, __tx_commit_ts, __tx_id, id, created_at, updated_at, user_id, product_id, interest_rate, amount, interest, duration, first_due_date, last_due_date, is_paid_off, note FROM ev LEFT JOIN b ON TRUE
WHERE b.bts IS NULL OR (__tx_commit_ts, __tx_id, __m_ord, rk) > (b.bts, b.btx, b.bord, 1)
