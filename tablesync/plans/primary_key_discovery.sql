-- Primary-key columns of every primary index, in attribute order.
SELECT i.datname, i.indrelname,
       COALESCE(list(a.attname ORDER BY a.attnum) FILTER (WHERE a.attname IS NOT NULL), []) AS key_cols
FROM catalog_indexes i
LEFT JOIN catalog_attributes a
  ON a.datname = i.datname AND a.attrelid = i.indrelid AND list_contains(i.indkey, a.attnum)
 AND NOT a.attisdropped AND a.attnum > 0
WHERE i.indisprimary
GROUP BY i.datname, i.indrelname, i.indexrelid
