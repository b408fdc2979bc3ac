-- Typed expense rows of every sheet; rows with any uncastable cell are left out.
WITH g AS (
  SELECT sheet, row_no, NULLIF(cells[1], '') AS c0, NULLIF(cells[2], '') AS c1, NULLIF(cells[3], '') AS c2, NULLIF(cells[4], '') AS c3, NULLIF(cells[5], '') AS c4, NULLIF(cells[6], '') AS c5, NULLIF(cells[7], '') AS c6, NULLIF(cells[8], '') AS c7, NULLIF(cells[9], '') AS c8, NULLIF(cells[10], '') AS c9
  FROM sheet_cells WHERE row_no BETWEEN 2 AND 1000
), t AS (
  SELECT *,
    CASE WHEN regexp_full_match(c0, '[+-]?[0-9]+') THEN TRY_CAST(c0 AS BIGINT) END AS year,
    CASE WHEN regexp_full_match(c1, '[+-]?[0-9]+') THEN TRY_CAST(c1 AS BIGINT) END AS month,
    CASE WHEN regexp_full_match(c2, '[+-]?[0-9]+') THEN TRY_CAST(c2 AS BIGINT) END AS day,
    CASE WHEN regexp_full_match(c3, '[+-]?[0-9]+') THEN DATE '1899-12-30' + TRY_CAST(c3 AS INTEGER) END AS date,
    TRY_CAST(c6 AS DOUBLE) AS price,
    CASE WHEN regexp_full_match(c9, '[+-]?[0-9]+') THEN TRY_CAST(c9 AS BIGINT) END AS billed_on
  FROM g
), b AS (
  SELECT *, list_filter([
      CASE WHEN c0 IS NOT NULL AND year IS NULL THEN 'year' END,
      CASE WHEN c1 IS NOT NULL AND month IS NULL THEN 'month' END,
      CASE WHEN c2 IS NOT NULL AND day IS NULL THEN 'day' END,
      CASE WHEN c3 IS NOT NULL AND date IS NULL THEN 'date' END,
      CASE WHEN c6 IS NOT NULL AND price IS NULL THEN 'price' END,
      CASE WHEN c9 IS NOT NULL AND billed_on IS NULL THEN 'billed_on' END], lambda x: x IS NOT NULL) AS bad_cells
  FROM t
)
SELECT sheet, row_no, year, month, day, CAST(date AS DATE) AS date, c4 AS item, c5 AS category, price,
       c7 AS payment_method, c8 AS notes, billed_on
FROM b WHERE len(bad_cells) = 0
