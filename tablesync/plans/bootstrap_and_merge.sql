-- A snapshot begun on 2025-02-15 with all later changes up to 2025-03-01 applied at once.
WITH e AS (
  SELECT DISTINCT * FROM loan_changes WHERE (id IS NOT NULL OR __m_op = 'T')
    AND __tx_commit_ts > TIMESTAMPTZ '2025-02-15 00:00:00+00' AND __tx_commit_ts <= TIMESTAMPTZ '2025-03-01 00:00:00+00'
), f AS (
  SELECT e.* REPLACE (CASE WHEN e.__m_op = 'U' THEN coalesce(e.note, b.note) ELSE e.note END AS note),
    (e.__tx_commit_ts, e.__tx_id, e.__m_ord, CASE WHEN e.__m_op = 'B' THEN 0 ELSE 1 END) AS pos
  FROM e LEFT JOIN (SELECT __tx_lsn, __m_ord, note FROM e WHERE __m_op = 'B' AND length(note) > 2000) b
    ON b.__tx_lsn = e.__tx_lsn AND b.__m_ord = e.__m_ord
), l AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos DESC) AS rn FROM f
  WHERE __m_op <> 'T' AND coalesce(pos > (SELECT max(pos) FROM f WHERE __m_op = 'T'), true)
)
SELECT id, created_at, updated_at, user_id, product_id, interest_rate, amount, interest, duration, first_due_date, last_due_date, is_paid_off, note FROM l WHERE rn = 1 AND __m_op IN ('I', 'U')
UNION ALL
SELECT id, created_at, updated_at, user_id, product_id, interest_rate, amount, interest, duration, first_due_date, last_due_date, is_paid_off, note FROM loans WHERE NOT EXISTS (SELECT 1 FROM f WHERE __m_op = 'T') AND id NOT IN (SELECT id FROM l)
