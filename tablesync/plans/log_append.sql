-- The log after two appends: every change row once per copy, with its UTC commit date.
SELECT __m_op, __m_ord, __m_lsn, __m_send_ts, __m_size, __m_wal_end, __tx_lsn, __tx_commit_ts, __tx_id, id, created_at,
       updated_at, user_id, product_id, interest_rate, amount, interest, duration, first_due_date, last_due_date,
       is_paid_off, note, CAST(timezone('UTC', __tx_commit_ts) AS DATE) AS __tx_commit_date
FROM loan_changes
