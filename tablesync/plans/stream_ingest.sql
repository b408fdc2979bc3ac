-- Landed frames: each distinct (stream, seq) once.
SELECT DISTINCT stream, seq, data_start, send_time, data_size, wal_end, payload FROM wal_frames
