-- Every field that a loan update changed, with its old and new value as text.
WITH b AS (SELECT DISTINCT * FROM loan_changes WHERE __m_op = 'B'),
u AS (SELECT DISTINCT * FROM loan_changes WHERE __m_op = 'U')
SELECT u.__tx_lsn, u.__m_ord, 'id' AS "column", u.id, u.__tx_commit_ts, CAST(b.id AS VARCHAR) AS old_value, CAST(u.id AS VARCHAR) AS new_value
FROM b JOIN u USING (__tx_lsn, __m_ord) WHERE b.id IS DISTINCT FROM u.id
UNION ALL
SELECT u.__tx_lsn, u.__m_ord, 'created_at' AS "column", u.id, u.__tx_commit_ts, strftime(b.created_at, '%Y-%m-%d %H:%M:%S.%f') AS old_value, strftime(u.created_at, '%Y-%m-%d %H:%M:%S.%f') AS new_value
FROM b JOIN u USING (__tx_lsn, __m_ord) WHERE b.created_at IS DISTINCT FROM u.created_at
UNION ALL
SELECT u.__tx_lsn, u.__m_ord, 'updated_at' AS "column", u.id, u.__tx_commit_ts, strftime(b.updated_at, '%Y-%m-%d %H:%M:%S.%f') AS old_value, strftime(u.updated_at, '%Y-%m-%d %H:%M:%S.%f') AS new_value
FROM b JOIN u USING (__tx_lsn, __m_ord) WHERE b.updated_at IS DISTINCT FROM u.updated_at
UNION ALL
SELECT u.__tx_lsn, u.__m_ord, 'user_id' AS "column", u.id, u.__tx_commit_ts, CAST(b.user_id AS VARCHAR) AS old_value, CAST(u.user_id AS VARCHAR) AS new_value
FROM b JOIN u USING (__tx_lsn, __m_ord) WHERE b.user_id IS DISTINCT FROM u.user_id
UNION ALL
SELECT u.__tx_lsn, u.__m_ord, 'product_id' AS "column", u.id, u.__tx_commit_ts, CAST(b.product_id AS VARCHAR) AS old_value, CAST(u.product_id AS VARCHAR) AS new_value
FROM b JOIN u USING (__tx_lsn, __m_ord) WHERE b.product_id IS DISTINCT FROM u.product_id
UNION ALL
SELECT u.__tx_lsn, u.__m_ord, 'interest_rate' AS "column", u.id, u.__tx_commit_ts, CAST(b.interest_rate AS VARCHAR) AS old_value, CAST(u.interest_rate AS VARCHAR) AS new_value
FROM b JOIN u USING (__tx_lsn, __m_ord) WHERE b.interest_rate IS DISTINCT FROM u.interest_rate
UNION ALL
SELECT u.__tx_lsn, u.__m_ord, 'amount' AS "column", u.id, u.__tx_commit_ts, CAST(b.amount AS VARCHAR) AS old_value, CAST(u.amount AS VARCHAR) AS new_value
FROM b JOIN u USING (__tx_lsn, __m_ord) WHERE b.amount IS DISTINCT FROM u.amount
UNION ALL
SELECT u.__tx_lsn, u.__m_ord, 'interest' AS "column", u.id, u.__tx_commit_ts, CAST(b.interest AS VARCHAR) AS old_value, CAST(u.interest AS VARCHAR) AS new_value
FROM b JOIN u USING (__tx_lsn, __m_ord) WHERE b.interest IS DISTINCT FROM u.interest
UNION ALL
SELECT u.__tx_lsn, u.__m_ord, 'duration' AS "column", u.id, u.__tx_commit_ts, CAST(b.duration AS VARCHAR) AS old_value, CAST(u.duration AS VARCHAR) AS new_value
FROM b JOIN u USING (__tx_lsn, __m_ord) WHERE b.duration IS DISTINCT FROM u.duration
UNION ALL
SELECT u.__tx_lsn, u.__m_ord, 'first_due_date' AS "column", u.id, u.__tx_commit_ts, CAST(b.first_due_date AS VARCHAR) AS old_value, CAST(u.first_due_date AS VARCHAR) AS new_value
FROM b JOIN u USING (__tx_lsn, __m_ord) WHERE b.first_due_date IS DISTINCT FROM u.first_due_date
UNION ALL
SELECT u.__tx_lsn, u.__m_ord, 'last_due_date' AS "column", u.id, u.__tx_commit_ts, CAST(b.last_due_date AS VARCHAR) AS old_value, CAST(u.last_due_date AS VARCHAR) AS new_value
FROM b JOIN u USING (__tx_lsn, __m_ord) WHERE b.last_due_date IS DISTINCT FROM u.last_due_date
UNION ALL
SELECT u.__tx_lsn, u.__m_ord, 'is_paid_off' AS "column", u.id, u.__tx_commit_ts, CAST(b.is_paid_off AS VARCHAR) AS old_value, CAST(u.is_paid_off AS VARCHAR) AS new_value
FROM b JOIN u USING (__tx_lsn, __m_ord) WHERE b.is_paid_off IS DISTINCT FROM u.is_paid_off
UNION ALL
SELECT u.__tx_lsn, u.__m_ord, 'note' AS "column", u.id, u.__tx_commit_ts, CAST(b.note AS VARCHAR) AS old_value, CAST(u.note AS VARCHAR) AS new_value
FROM b JOIN u USING (__tx_lsn, __m_ord) WHERE b.note IS DISTINCT FROM u.note AND NOT (u.note IS NULL AND length(b.note) > 2000)
