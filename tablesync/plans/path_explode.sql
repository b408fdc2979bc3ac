-- Path pieces of each collection with 1-based positions; a root gives one NULL piece.
WITH p AS (SELECT id, string_split(trim(location, '/'), '/') AS parts FROM collections)
SELECT id, CAST(unnest(generate_series(1, len(parts))) AS INTEGER) AS pos,
       TRY_CAST(NULLIF(unnest(parts), '') AS BIGINT) AS part
FROM p
