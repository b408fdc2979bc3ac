-- Times of more than 600 seconds without a spool file, per database.
WITH f AS (
  SELECT DISTINCT regexp_extract(file_name, '^\d{20}-\d{20}-([^.]*)\.', 1) AS database,
         strptime(regexp_extract(file_name, '^\d{20}-(\d{20})-', 1) || '+00', '%Y%m%d%H%M%S%f%z') AS closed
  FROM spool_lines
), g AS (SELECT *, lag(closed) OVER (PARTITION BY database ORDER BY closed) AS prev FROM f)
SELECT database, prev AS silence_start, closed AS silence_end, (epoch_us(closed) - epoch_us(prev)) / 1e6 AS silence_s
FROM g WHERE epoch_us(closed) - epoch_us(prev) > 600000000
