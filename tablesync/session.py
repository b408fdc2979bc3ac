"""Session helpers: time zone, shared work folders and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """All dates derived from instants (partition days, cutoffs) are UTC days."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def bound_batches(spark: SparkSession) -> None:
    """Send rows to Python in batches of about 4 MB, unless the session sets another size.

    Spark's own bound is 10,000 rows, which can be hundreds of megabytes of long texts,
    held by the executor and by each of its Python processes.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(name, spark.conf.get(name, "4m"))


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    When a local session names none (a laptop or a unit test), a private folder is
    created and registered as the checkpoint folder, so later calls agree. On a
    cluster that would be another folder on each machine, so it is an error there.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        configured = tempfile.mkdtemp(prefix="tablesync-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder (survives executor loss)."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
