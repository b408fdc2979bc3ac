-- Repayment spool lines as typed rows.
SELECT file_name, line_no, json_extract_string(value, '$.__tb.fqn') AS fqn,
       json_extract_string(value, '$.__m_op') AS __m_op,
       CAST(json_extract(value, '$.__m_ord') AS BIGINT) AS __m_ord,
       CAST(json_extract(value, '$.__m_lsn') AS BIGINT) AS __m_lsn,
       CAST(json_extract_string(value, '$.__m_send_ts') AS TIMESTAMPTZ) AS __m_send_ts,
       CAST(json_extract(value, '$.__m_size') AS BIGINT) AS __m_size,
       CAST(json_extract(value, '$.__m_wal_end') AS BIGINT) AS __m_wal_end,
       CAST(json_extract(value, '$.__tx_lsn') AS BIGINT) AS __tx_lsn,
       CAST(json_extract_string(value, '$.__tx_commit_ts') AS TIMESTAMPTZ) AS __tx_commit_ts,
       CAST(json_extract(value, '$.__tx_id') AS BIGINT) AS __tx_id,
       CAST(json_extract_string(value, '$.id') AS BIGINT) AS id,
       CAST(json_extract_string(value, '$.created_at') AS TIMESTAMPTZ) AS created_at,
       CAST(json_extract_string(value, '$.updated_at') AS TIMESTAMPTZ) AS updated_at,
       CAST(json_extract_string(value, '$.loan_id') AS BIGINT) AS loan_id,
       CAST(json_extract_string(value, '$.amount') AS DECIMAL(10, 2)) AS amount,
       json_extract_string(value, '$.note') AS note
FROM spool_lines
WHERE json_extract_string(value, '$.__tb.fqn') LIKE '%.public.repayment'
