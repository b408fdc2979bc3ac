-- Open loans at least an hour old on 2025-03-01 UTC: total owed, repaid, outstanding.
WITH paid AS (SELECT loan_id, SUM(amount) AS paid FROM repayments GROUP BY loan_id)
SELECT l.id AS loan_id, l.amount + l.interest AS total, COALESCE(p.paid, 0) AS paid,
       l.amount + l.interest - COALESCE(p.paid, 0) AS outstanding
FROM loans l LEFT JOIN paid p ON p.loan_id = l.id
WHERE NOT l.is_paid_off AND l.created_at <= TIMESTAMPTZ '2025-03-01 00:00:00+00' - INTERVAL 1 HOUR
