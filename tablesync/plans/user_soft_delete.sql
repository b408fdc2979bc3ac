-- Active users who never logged in and signed up before 2025 become inactive.
WITH s AS (
  SELECT *, is_active AND last_login IS NULL AND created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' AS hit FROM users
)
SELECT id, created_at,
       CASE WHEN hit THEN TIMESTAMPTZ '2025-03-01 00:00:00+00' ELSE updated_at END AS updated_at,
       username, email, password, last_login,
       CASE WHEN hit THEN FALSE ELSE is_active END AS is_active
FROM s
