-- Runs of arrival numbers missing from each stream.
WITH s AS (SELECT DISTINCT stream, seq FROM wal_frames),
p AS (SELECT stream, seq, COALESCE(lag(seq) OVER (PARTITION BY stream ORDER BY seq), 0) AS prev FROM s)
SELECT stream, prev + 1 AS gap_from, seq - 1 AS gap_to, seq - 1 - prev AS missing FROM p WHERE seq - prev > 1
