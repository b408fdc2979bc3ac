-- Per hour of send time: messages, latest commit, latest log position and delay to the hour's end.
WITH ev AS (SELECT DISTINCT ON (__tx_lsn, __m_ord, __m_op) * FROM loan_changes),
w AS (SELECT *, date_trunc('hour', __m_send_ts) AS window_start FROM ev)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, COUNT(*) AS messages,
       MAX(__tx_commit_ts) AS latest_commit_ts, MAX(__m_lsn) AS latest_lsn,
       (epoch_us(window_start + INTERVAL 1 HOUR) - epoch_us(MAX(__tx_commit_ts))) / 1000000.0 AS delay_s
FROM w GROUP BY window_start
