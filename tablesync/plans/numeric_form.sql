-- Numeric forms of six loan columns of different types.
SELECT id, CAST(floor(epoch(created_at)) AS DECIMAL(38,9)) AS created_at, CAST(epoch(CAST(first_due_date AS TIMESTAMP)) AS DECIMAL(38,9)) AS first_due_date, CAST(amount AS DECIMAL(38,9)) AS amount, CAST(interest_rate AS DECIMAL(38,9)) AS interest_rate, CAST(CASE WHEN is_paid_off THEN 1 WHEN NOT is_paid_off THEN 0 END AS DECIMAL(38,9)) AS is_paid_off, CAST(length(note) AS DECIMAL(38,9)) AS note FROM loans
