"""SQL-callable versions of the BI helpers, as temporary SQL functions.

After ``register(spark)``:

    SELECT entity_url('https://bi.example.com', 'collection', id, name) FROM collections
    SELECT slug(name) FROM collections

Both are SQL-bodied functions, so Catalyst inlines them like any built-in
expression (no Python at run time).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_FUNCTIONS = (
    "CREATE OR REPLACE TEMPORARY FUNCTION slug(name STRING) RETURNS STRING "
    "RETURN lower(regexp_replace(name, '[^A-Za-z0-9]', '-'))",
    "CREATE OR REPLACE TEMPORARY FUNCTION entity_url(site STRING, kind STRING, entity_id BIGINT, name STRING) "
    "RETURNS STRING RETURN concat(site, '/', kind, '/', CAST(entity_id AS STRING), '-', "
    "lower(regexp_replace(name, '[^A-Za-z0-9]', '-')))",
)


def register(spark: SparkSession) -> None:
    for statement in _FUNCTIONS:
        spark.sql(statement)
