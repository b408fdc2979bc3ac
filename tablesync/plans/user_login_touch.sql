-- Borrowers of loans created on 2025-02-27 (UTC) get a login at 2025-03-01 00:00 UTC.
WITH k AS (SELECT DISTINCT user_id FROM loans
           WHERE CAST(timezone('UTC', created_at) AS DATE) = DATE '2025-02-27')
SELECT u.id, u.created_at,
       CASE WHEN k.user_id IS NOT NULL THEN TIMESTAMPTZ '2025-03-01 00:00:00+00' ELSE u.updated_at END AS updated_at,
       u.username, u.email, u.password,
       CASE WHEN k.user_id IS NOT NULL THEN TIMESTAMPTZ '2025-03-01 00:00:00+00' ELSE u.last_login END AS last_login,
       u.is_active
FROM users u LEFT JOIN k ON k.user_id = u.id
