-- Change events sent after the 07:00 UTC merge of the first midnight at or after their commit.
WITH ev AS (SELECT DISTINCT * FROM loan_changes),
d AS (
  SELECT *, CASE WHEN __tx_commit_ts = date_trunc('day', __tx_commit_ts) THEN date_trunc('day', __tx_commit_ts)
                 ELSE date_trunc('day', __tx_commit_ts) + INTERVAL 1 DAY END + INTERVAL 7 HOUR AS due_run
  FROM ev
)
SELECT __tx_lsn, __m_ord, __m_op, CASE WHEN __m_op <> 'T' THEN id END AS id, __tx_commit_ts, __m_send_ts, due_run,
       CAST(floor((epoch_us(__m_send_ts) - epoch_us(due_run)) / 1000000) AS BIGINT) AS delay_s
FROM d WHERE __m_send_ts > due_run
