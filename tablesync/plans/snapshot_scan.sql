-- The loan table as read from its source, columns in catalog order.
SELECT id, created_at, updated_at, user_id, product_id, interest_rate, amount, interest, duration, first_due_date, last_due_date, is_paid_off, note FROM loans
