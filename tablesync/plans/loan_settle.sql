-- Loans the repayments of 2025-02-28 (UTC) pay off exactly.
WITH s AS (
  SELECT loan_id,
         SUM(amount) FILTER (WHERE created_at < TIMESTAMPTZ '2025-02-28 00:00:00+00') AS earlier,
         SUM(amount) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-02-28 00:00:00+00') AS new
  FROM repayments WHERE created_at < TIMESTAMPTZ '2025-03-01 00:00:00+00'
  GROUP BY loan_id
)
SELECT s.loan_id, COALESCE(s.earlier, 0) AS earlier_paid, s.new AS new_paid, l.amount + l.interest AS total,
       COALESCE(s.earlier, 0) + s.new = l.amount + l.interest AS settled
FROM s JOIN loans l ON l.id = s.loan_id
WHERE s.new IS NOT NULL
