-- Newest table descriptor per table among spool events.
WITH ev AS (
  SELECT file_name, line_no,
         json_extract_string(value, '$.__tb.fqn') AS fqn,
         CAST(json_extract_string(value, '$.__tx_commit_ts') AS TIMESTAMPTZ) AS ts,
         CAST(json_extract(value, '$.__tx_id') AS BIGINT) AS tx,
         CAST(json_extract(value, '$.__m_ord') AS BIGINT) AS ord,
         json_extract(value, '$.__tb.columns') AS cols
  FROM spool_lines
), last AS (
  SELECT fqn, arg_max(cols, (ts, tx, ord, file_name, line_no)) AS cols FROM ev GROUP BY fqn
)
SELECT fqn,
       CAST(json_extract_string(cols, '$[*].name') AS VARCHAR[]) AS columns,
       CAST(json_extract_string(cols, '$[*].dtype') AS VARCHAR[]) AS dtypes,
       CAST(json_array_length(cols) AS INTEGER) AS n_columns
FROM last
