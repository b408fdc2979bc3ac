-- Add-only schema plan per table: every column in first-seen order.
WITH ev AS (
  SELECT file_name, line_no,
         json_extract_string(value, '$.__tb.fqn') AS fqn,
         CAST(json_extract_string(value, '$.__tx_commit_ts') AS TIMESTAMPTZ) AS ts,
         CAST(json_extract(value, '$.__tx_id') AS BIGINT) AS tx,
         CAST(json_extract(value, '$.__m_ord') AS BIGINT) AS ord,
         json_extract(value, '$.__tb.columns') AS cols
  FROM spool_lines
), c AS (
  SELECT fqn, ts, tx, ord, file_name, line_no,
         unnest(generate_series(0, CAST(json_array_length(cols) AS INTEGER) - 1)) AS idx,
         unnest(CAST(json_extract_string(cols, '$[*].name') AS VARCHAR[])) AS "column",
         unnest(CAST(json_extract_string(cols, '$[*].dtype') AS VARCHAR[])) AS dtype
  FROM ev
), f AS (
  SELECT fqn, "column", arg_min(dtype, (ts, tx, ord, file_name, line_no, idx)) AS dtype,
         min((ts, tx, ord, file_name, line_no, idx)) AS first_at
  FROM c GROUP BY fqn, "column"
), s AS (SELECT fqn, min((ts, tx, ord, file_name, line_no)) AS start FROM ev GROUP BY fqn)
SELECT f.fqn, f."column",
       CAST(row_number() OVER (PARTITION BY f.fqn ORDER BY f.first_at) AS INTEGER) AS position,
       f.dtype, f.first_at[1] AS added_at,
       (f.first_at[1], f.first_at[2], f.first_at[3], f.first_at[4], f.first_at[5]) = s.start AS initial
FROM f JOIN s ON f.fqn = s.fqn
