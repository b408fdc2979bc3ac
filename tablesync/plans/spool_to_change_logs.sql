-- Per table: distinct events appended by op, oversized events rejected, evolved columns and commit span.
WITH ev AS (
  SELECT file_name, line_no, octet_length(encode(value)) AS bytes,
         json_extract_string(value, '$.__tb.fqn') AS fqn,
         CAST(json_extract(value, '$.__tx_lsn') AS BIGINT) AS lsn,
         CAST(json_extract(value, '$.__m_ord') AS BIGINT) AS ord,
         json_extract_string(value, '$.__m_op') AS op,
         CAST(json_extract_string(value, '$.__tx_commit_ts') AS TIMESTAMPTZ) AS ts,
         CAST(json_extract(value, '$.__tx_id') AS BIGINT) AS tx,
         json_extract(value, '$.__tb.columns') AS cols
  FROM spool_lines
), acc AS (
  SELECT DISTINCT fqn, lsn, ord, op, ts FROM ev WHERE bytes <= 8000000
), rej AS (
  SELECT fqn, count(*) AS rejected FROM (SELECT DISTINCT fqn, lsn, ord, op FROM ev WHERE bytes > 8000000) GROUP BY fqn
), c AS (
  SELECT fqn, ts, tx, ord, file_name, line_no,
         unnest(generate_series(0, CAST(json_array_length(cols) AS INTEGER) - 1)) AS idx,
         unnest(CAST(json_extract_string(cols, '$[*].name') AS VARCHAR[])) AS name
  FROM ev WHERE bytes <= 8000000
), f AS (
  SELECT fqn, name, min((ts, tx, ord, file_name, line_no, idx)) AS first_at FROM c GROUP BY fqn, name
), cl AS (SELECT fqn, list(name ORDER BY first_at) AS columns FROM f GROUP BY fqn),
s AS (
  SELECT fqn, count(*) AS rows,
         count(*) FILTER (WHERE op = 'I') AS inserts, count(*) FILTER (WHERE op = 'U') AS updates,
         count(*) FILTER (WHERE op = 'B') AS before_images, count(*) FILTER (WHERE op = 'D') AS deletes,
         count(*) FILTER (WHERE op = 'T') AS truncates, min(ts) AS first_commit_ts, max(ts) AS last_commit_ts
  FROM acc GROUP BY fqn
)
SELECT s.fqn, s.rows, s.inserts, s.updates, s.before_images, s.deletes, s.truncates, COALESCE(rej.rejected, 0) AS rejected,
       cl.columns, s.first_commit_ts, s.last_commit_ts
FROM s LEFT JOIN rej ON rej.fqn = s.fqn LEFT JOIN cl ON cl.fqn = s.fqn
