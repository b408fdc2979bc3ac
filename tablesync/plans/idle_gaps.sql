-- Silences over 60 seconds between consecutive frames of each stream.
WITH f AS (SELECT DISTINCT stream, seq, send_time FROM wal_frames),
p AS (SELECT stream, send_time, lag(send_time) OVER (PARTITION BY stream ORDER BY send_time, seq) AS prev FROM f)
SELECT stream, prev AS gap_start, send_time AS gap_end, (epoch_us(send_time) - epoch_us(prev)) / 1000000.0 AS gap_s
FROM p WHERE prev IS NOT NULL AND (epoch_us(send_time) - epoch_us(prev)) > 60000000
