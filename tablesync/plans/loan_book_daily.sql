-- The loan book at each midnight, by a replay of the log for every day.
WITH days AS (SELECT CAST(d AS DATE) AS day, CAST(d AS TIMESTAMP) AT TIME ZONE 'UTC' AS m
  FROM range(TIMESTAMP '2025-01-02', TIMESTAMP '2025-03-02', INTERVAL 1 DAY) t(d)),
e AS (
  SELECT *, (__tx_commit_ts, __tx_id, __m_ord, CASE WHEN __m_op = 'B' THEN 0 ELSE 1 END) AS pos
  FROM (SELECT DISTINCT * FROM loan_changes WHERE id IS NOT NULL OR __m_op = 'T')
), t AS (SELECT day, max(pos) AS barrier FROM days JOIN e ON __tx_commit_ts <= m WHERE __m_op = 'T' GROUP BY day),
l AS (
  SELECT days.day, m, e.*, row_number() OVER (PARTITION BY days.day, id ORDER BY pos DESC) AS rn
  FROM days JOIN e ON __tx_commit_ts <= m LEFT JOIN t ON t.day = days.day
  WHERE __m_op <> 'T' AND (barrier IS NULL OR pos > barrier)
), s AS (SELECT * FROM l WHERE rn = 1 AND __m_op IN ('I', 'U')),
p AS (
  SELECT s.day, s.id, sum(r.amount) AS paid FROM s JOIN repayments r ON r.loan_id = s.id AND r.created_at <= s.m GROUP BY s.day, s.id
)
SELECT s.day, product_id, count(*) AS loans, count(*) FILTER (WHERE NOT is_paid_off) AS open_loans,
  coalesce(sum(coalesce(amount, 0) + coalesce(interest, 0) - coalesce(paid, 0)) FILTER (WHERE NOT is_paid_off), 0) AS outstanding
FROM s LEFT JOIN p ON p.day = s.day AND p.id = s.id GROUP BY s.day, product_id
