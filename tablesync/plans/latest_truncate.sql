-- Position of the latest truncate up to 2025-03-01 UTC, or the epoch.
WITH t AS (
  SELECT __tx_commit_ts, __tx_id, __m_ord FROM loan_changes
  WHERE __m_op = 'T' AND __tx_commit_ts <= TIMESTAMPTZ '2025-03-01 00:00:00+00'
  ORDER BY 1 DESC, 2 DESC, 3 DESC LIMIT 1
)
SELECT COALESCE((SELECT __tx_commit_ts FROM t), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS barrier_ts,
       (SELECT __tx_id FROM t) AS barrier_tx_id,
       (SELECT __m_ord FROM t) AS barrier_ord
