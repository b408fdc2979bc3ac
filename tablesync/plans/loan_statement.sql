-- Repayments with the loan version in force at their time, and the balance they left.
WITH events AS (
  SELECT DISTINCT __tx_lsn, __tx_commit_ts AS ts, __tx_id AS tx, __m_ord AS ord, __m_op AS op, id, interest_rate, amount, interest, is_paid_off
  FROM loan_changes
  WHERE __m_op <> 'B'
),
closed AS (
  SELECT *,
         lead(ts) OVER (PARTITION BY id ORDER BY ts, tx, ord) AS next_change,
         (SELECT min(t.ts) FROM events t WHERE t.op = 'T' AND (t.ts, t.tx, t.ord) > (e.ts, e.tx, e.ord)) AS next_truncate
  FROM events e
  WHERE op <> 'T' AND id IS NOT NULL
),
versions AS (
  SELECT id, ts AS valid_from, coalesce(least(next_change, next_truncate), next_change, next_truncate) AS valid_to,
         interest_rate, amount, interest, is_paid_off
  FROM closed
  WHERE op IN ('I', 'U')
)
SELECT r.id, r.loan_id, r.created_at, r.amount, v.valid_from, v.interest_rate, v.amount AS loan_amount, v.interest, v.is_paid_off,
       sum(r.amount) OVER paid AS paid,
       v.amount + v.interest - sum(r.amount) OVER paid AS balance
FROM repayments r
LEFT JOIN versions v
  ON v.id = r.loan_id AND v.valid_from <= r.created_at AND (v.valid_to IS NULL OR v.valid_to > r.created_at)
WINDOW paid AS (PARTITION BY r.loan_id ORDER BY r.created_at, r.id)
