-- BI link site/collection/id-slug for each collection.
SELECT id, 'https://bi.example.com/collection/' || CAST(id AS VARCHAR) || '-' ||
           lower(regexp_replace(name, '[^A-Za-z0-9]', '-', 'g')) AS url
FROM collections
