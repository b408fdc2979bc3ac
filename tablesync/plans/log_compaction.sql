-- Events after the horizon, and for each loan that exists at the horizon the event that decided it.
WITH events AS (SELECT DISTINCT *, CASE WHEN __m_op = 'B' THEN 0 ELSE 1 END AS rk FROM loan_changes),
old AS (SELECT * FROM events WHERE __tx_commit_ts <= TIMESTAMPTZ '2025-02-15 00:00:00+00'),
cleared AS (SELECT max((__tx_commit_ts, __tx_id, __m_ord, rk)) AS at FROM old WHERE __m_op = 'T'),
ranked AS (
  SELECT o.*, row_number() OVER (PARTITION BY id ORDER BY __tx_commit_ts DESC, __tx_id DESC, __m_ord DESC, rk DESC) AS rn
  FROM old o, cleared
  WHERE id IS NOT NULL AND __m_op <> 'T' AND (cleared.at IS NULL OR (__tx_commit_ts, __tx_id, __m_ord, rk) > cleared.at)
),
unsent AS (SELECT DISTINCT __tx_lsn, __m_ord, note FROM old WHERE __m_op = 'B' AND length(note) > 2000),
base AS (
  SELECT r.* EXCLUDE (rk, rn, note), coalesce(r.note, CASE WHEN r.__m_op = 'U' THEN u.note END) AS note, true AS base
  FROM ranked r LEFT JOIN unsent u USING (__tx_lsn, __m_ord)
  WHERE rn = 1 AND r.__m_op IN ('I', 'U')
),
every AS (
  SELECT * FROM base
  UNION ALL BY NAME
  SELECT * EXCLUDE (rk), false AS base FROM events WHERE __tx_commit_ts > TIMESTAMPTZ '2025-02-15 00:00:00+00'
)
SELECT __m_op, __m_ord, __m_lsn, __m_send_ts, __m_size, __m_wal_end, __tx_lsn, __tx_commit_ts, __tx_id, id, created_at, updated_at,
       user_id, product_id, interest_rate, amount, interest, duration, first_due_date, last_due_date, is_paid_off, note, base
FROM every
