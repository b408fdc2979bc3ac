-- Loans whose paid-off flag disagrees with their repayments.
WITH paid AS (SELECT loan_id, SUM(amount) AS paid FROM repayments GROUP BY loan_id),
j AS (
  SELECT l.id AS loan_id, l.is_paid_off, l.amount + l.interest AS total, COALESCE(p.paid, 0) AS paid
  FROM loans l LEFT JOIN paid p ON p.loan_id = l.id
), c AS (
  SELECT *, CASE WHEN paid > total THEN 'overpaid'
                 WHEN is_paid_off AND paid < total THEN 'underpaid'
                 WHEN NOT is_paid_off AND paid = total THEN 'unflagged' END AS issue
  FROM j
)
SELECT loan_id, is_paid_off, total, paid, issue FROM c WHERE issue IS NOT NULL
