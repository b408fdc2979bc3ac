-- Ancestor names root to parent, then the collection's own name; NULL for roots.
WITH p AS (SELECT id, name, string_split(trim(location, '/'), '/') AS parts FROM collections),
e AS (
  SELECT id, name, unnest(generate_series(1, len(parts))) AS pos,
         TRY_CAST(NULLIF(unnest(parts), '') AS BIGINT) AS part
  FROM p
), j AS (
  SELECT e.id, e.name, e.pos, e.part, c.name AS anc FROM e LEFT JOIN collections c ON c.id = e.part
)
SELECT id, CASE WHEN bool_and(part IS NULL) THEN NULL
                ELSE list_append(list(anc ORDER BY pos), any_value(name)) END AS parents
FROM j GROUP BY id
