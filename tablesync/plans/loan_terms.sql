-- Interest recomputed to the cent (half away from zero) and last due date, with checks.
WITH t AS (
  SELECT id, interest AS stored_interest, last_due_date AS stored_last,
         CAST((CAST(amount * 100 AS BIGINT) * interest_rate + 50) // 100 AS DECIMAL(12, 0)) * 0.01 AS interest,
         first_due_date + CAST(duration AS INTEGER) AS last_due_date
  FROM loans
)
SELECT id, CAST(interest AS DECIMAL(10, 2)) AS interest, CAST(last_due_date AS DATE) AS last_due_date,
       COALESCE(stored_interest = interest, FALSE) AS interest_ok,
       COALESCE(stored_last = CAST(last_due_date AS DATE), FALSE) AS last_due_ok
FROM t
