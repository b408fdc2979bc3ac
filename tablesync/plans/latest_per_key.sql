-- Each id's last I/U/D event in (2025-01-20, 2025-03-01].
WITH ev AS (
  SELECT DISTINCT * FROM loan_changes
  WHERE __tx_commit_ts > TIMESTAMPTZ '2025-01-20 00:00:00+00'
    AND __tx_commit_ts <= TIMESTAMPTZ '2025-03-01 00:00:00+00'
    AND __m_op IN ('I', 'U', 'D')
), r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY __tx_commit_ts DESC, __tx_id DESC, __m_ord DESC) AS rn FROM ev
)
SELECT __m_op, __m_ord, __m_lsn, __m_send_ts, __m_size, __m_wal_end, __tx_lsn, __tx_commit_ts, __tx_id, id, created_at, updated_at, user_id, product_id, interest_rate, amount, interest, duration, first_due_date, last_due_date, is_paid_off, note FROM r WHERE rn = 1
