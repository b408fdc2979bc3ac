"""Jobs over the BI folder tree (``collections``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators import hierarchy
from tablesync.session import work_dir
from tablesync.sources.tables import read_table

SITE = "https://bi.example.com"


def path_explode(spark: SparkSession, root: str) -> DataFrame:
    """Ancestor ids of each collection with 1-based positions."""
    return hierarchy.path_explode(read_table(spark, root, "collections"))


def collection_ancestors(spark: SparkSession, root: str) -> DataFrame:
    """Ancestor names root to parent plus own name, materialized as a table sorted by id."""
    result = hierarchy.collection_ancestors(read_table(spark, root, "collections"))
    path = work_dir(spark, "collection-ancestors")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    result.repartitionByRange(n, "id").sortWithinPartitions("id").write.parquet(path)
    return spark.read.parquet(path)


def entity_url(spark: SparkSession, root: str, site: str = SITE, kind: str = "collection") -> DataFrame:
    """BI link ``site/kind/id-slug`` for each collection."""
    c = read_table(spark, root, "collections")
    return c.select("id", hierarchy.entity_url(F.lit(site), F.lit(kind), F.col("id"), F.col("name")).alias("url"))
