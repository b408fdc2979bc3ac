-- Every version of every loan with the interval in which it was current.
WITH ev AS (SELECT DISTINCT * FROM loan_changes),
r AS (SELECT *, CASE WHEN __m_op = 'B' THEN 0 ELSE 1 END AS rk FROM ev),
c AS (
  SELECT *, lead(__tx_commit_ts) OVER (PARTITION BY id ORDER BY __tx_commit_ts, __tx_id, __m_ord, rk) AS next_ts
  FROM r WHERE __m_op IN ('I', 'U', 'D')
), t AS (SELECT __tx_commit_ts AS tts, __tx_id AS ttx, __m_ord AS tord FROM r WHERE __m_op = 'T'),
v AS (
  SELECT c.*, (SELECT min(tts) FROM t WHERE (tts, ttx, tord, 1) > (c.__tx_commit_ts, c.__tx_id, c.__m_ord, c.rk)) AS next_t
  FROM c WHERE __m_op IN ('I', 'U')
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY __tx_commit_ts, __tx_id, __m_ord, rk) AS version,
       __tx_commit_ts AS valid_from,
       CASE WHEN next_ts IS NULL THEN next_t WHEN next_t IS NULL THEN next_ts ELSE least(next_ts, next_t) END AS valid_to,
       __m_op AS op, created_at, updated_at, user_id, product_id, interest_rate, amount, interest, duration, first_due_date, last_due_date, is_paid_off, note
FROM v
