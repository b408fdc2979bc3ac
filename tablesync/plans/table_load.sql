-- Repayments loaded in two batches equal the repayments table.
SELECT id, created_at, updated_at, loan_id, amount FROM repayments
