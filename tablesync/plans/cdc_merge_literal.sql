-- Two windows merged the classic way: (epoch, 2025-01-20], then (2025-01-20, 2025-02-01].
WITH w1 AS (
  SELECT * FROM loan_changes
  WHERE __tx_commit_ts <= TIMESTAMPTZ '2025-01-20 00:00:00+00'
), t1 AS (
  SELECT COALESCE(MAX(__tx_commit_ts), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS t FROM w1 WHERE __m_op = 'T'
), s1 AS (
  SELECT * FROM (
    SELECT w1.*, row_number() OVER (PARTITION BY id ORDER BY __tx_commit_ts DESC, __tx_id DESC, __m_ord DESC) AS rn
    FROM w1, t1 WHERE __m_op IN ('I', 'U', 'D') AND __tx_commit_ts > t1.t
  ) WHERE rn = 1
), r1 AS (
  SELECT id, created_at, updated_at, user_id, product_id, interest_rate, amount, interest, duration, first_due_date, last_due_date, is_paid_off, note FROM s1
), w2 AS (
  SELECT * FROM loan_changes
  WHERE __tx_commit_ts > TIMESTAMPTZ '2025-01-20 00:00:00+00'
    AND __tx_commit_ts <= TIMESTAMPTZ '2025-02-01 00:00:00+00'
), t2 AS (
  SELECT COALESCE(MAX(__tx_commit_ts), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS t FROM w2 WHERE __m_op = 'T'
), s2 AS (
  SELECT * FROM (
    SELECT w2.*, row_number() OVER (PARTITION BY id ORDER BY __tx_commit_ts DESC, __tx_id DESC, __m_ord DESC) AS rn
    FROM w2, t2 WHERE __m_op IN ('I', 'U', 'D') AND __tx_commit_ts > t2.t
  ) WHERE rn = 1
)
SELECT r1.* FROM r1 LEFT JOIN s2 ON r1.id = s2.id WHERE s2.id IS NULL OR s2.__m_op = 'I'
UNION ALL
SELECT s2.id, s2.created_at, s2.updated_at, s2.user_id, s2.product_id, s2.interest_rate, s2.amount, s2.interest, s2.duration, s2.first_due_date, s2.last_due_date, s2.is_paid_off, s2.note FROM s2 LEFT JOIN r1 ON r1.id = s2.id
WHERE r1.id IS NULL OR s2.__m_op = 'U'
