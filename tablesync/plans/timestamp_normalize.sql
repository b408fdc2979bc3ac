-- Commit, send and creation times of each spool line as Unix microseconds.
SELECT file_name, line_no,
       epoch_us(CAST(json_extract_string(value, '$.__tx_commit_ts') AS TIMESTAMPTZ)) AS commit_us,
       epoch_us(CAST(json_extract_string(value, '$.__m_send_ts') AS TIMESTAMPTZ)) AS send_us,
       epoch_us(TRY_CAST(json_extract_string(value, '$.created_at') AS TIMESTAMPTZ)) AS created_us
FROM spool_lines
