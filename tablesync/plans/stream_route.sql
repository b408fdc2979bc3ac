-- Each distinct spool event (table, identity) with the log it is routed to.
SELECT DISTINCT json_extract_string(value, '$.__tb.fqn') AS fqn,
       CAST(json_extract(value, '$.__tx_lsn') AS BIGINT) AS __tx_lsn,
       CAST(json_extract(value, '$.__m_ord') AS BIGINT) AS __m_ord,
       json_extract_string(value, '$.__m_op') AS __m_op,
       'log__' || split_part(json_extract_string(value, '$.__tb.fqn'), '.', 1) || '.'
         || split_part(json_extract_string(value, '$.__tb.fqn'), '.', 2) || '__'
         || split_part(json_extract_string(value, '$.__tb.fqn'), '.', 3) AS log_name,
       CAST(json_extract_string(value, '$.__tx_commit_ts') AS TIMESTAMPTZ) AS __tx_commit_ts
FROM spool_lines
