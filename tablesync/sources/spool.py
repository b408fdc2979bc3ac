"""Spool files: change events as JSON lines, one source table per file.

Each line is one JSON object: the nine envelope fields (times as ISO-8601
text with offset), the table descriptor ``__tb`` (fqn and ordered columns
with their source types) and the data columns (timestamps as source text
such as ``2025-01-03 10:11:12.5+00``, numerics as JSON numbers).

Lines are read as ``(file_name, line_no, value)``; parsing is ``from_json``
under explicit schemas (the descriptor is never inferred), so a table's
columns are typed from its own descriptor's source types.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.operators import changelog as cl
from tablesync.operators import ordered

COLUMN_DESC = T.StructType(
    [
        T.StructField("pk", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("dtype", T.StringType()),
        T.StructField("bq_dtype", T.StringType()),
        T.StructField("proto_dtype", T.StringType()),
    ]
)
TABLE_DESC = T.StructType(
    [
        T.StructField("fqn", T.StringType()),
        T.StructField("proto_classname", T.StringType()),
        T.StructField("proto_filename", T.StringType()),
        T.StructField("columns", T.ArrayType(COLUMN_DESC)),
    ]
)
ENVELOPE_JSON = T.StructType(
    [
        T.StructField("__m_op", T.StringType()),
        T.StructField("__m_ord", T.LongType()),
        T.StructField("__m_lsn", T.LongType()),
        T.StructField("__m_send_ts", T.StringType()),
        T.StructField("__m_size", T.LongType()),
        T.StructField("__m_wal_end", T.LongType()),
        T.StructField("__tx_lsn", T.LongType()),
        T.StructField("__tx_commit_ts", T.StringType()),
        T.StructField("__tx_id", T.LongType()),
        T.StructField("__tb", TABLE_DESC),
    ]
)
LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)
# The largest encoded event the log accepts, in bytes.
MAX_ROW_BYTES = 8_000_000
SPOOL_ORDER = ("__tx_commit_ts", "__tx_id", "__m_ord", "file_name", "line_no")


def parse_timestamp(text: Column) -> Column:
    """ISO-8601 or source text with a zone offset to an instant (microseconds kept)."""
    return text.try_cast("timestamp")


def parse_envelope(lines: DataFrame) -> DataFrame:
    """Lines with typed envelope fields, ``__tb`` and ``fqn``; ``value`` is kept."""
    env = F.from_json(F.col("value"), ENVELOPE_JSON)
    out = lines.withColumn("__e", env)
    fields = []
    for f in ENVELOPE_JSON.fields:
        c = F.col(f"__e.{f.name}")
        if f.name in ("__m_send_ts", "__tx_commit_ts"):
            c = parse_timestamp(c)
        fields.append(c.alias(f.name))
    return out.select(*lines.columns, F.col("__e.__tb.fqn").alias("fqn"), *fields).drop("__e")


# Source type -> (type read from JSON, final Spark type); anything else is text.
_READ_TYPES = {
    "smallint": ("bigint", "bigint"),
    "integer": ("bigint", "bigint"),
    "bigint": ("bigint", "bigint"),
    "numeric": ("decimal(38,9)", "decimal(38,9)"),
    "double precision": ("double", "double"),
    "real": ("double", "double"),
    "boolean": ("boolean", "boolean"),
    "timestamp with time zone": ("string", "timestamp"),
    "timestamp without time zone": ("string", "timestamp_ntz"),
    "date": ("string", "date"),
}


def spark_type_for(dtype: str, overrides: dict[str, str] | None = None) -> tuple[str, str]:
    if overrides and dtype in overrides:
        return overrides[dtype], overrides[dtype]
    return _READ_TYPES.get(dtype, ("string", "string"))


def typed_data(
    parsed: DataFrame, columns: Sequence[tuple[str, str]], overrides: dict[str, str] | None = None
) -> DataFrame:
    """Add the data columns ``(name, source type)`` typed from the line's JSON."""
    read = T.StructType(
        [T.StructField(n, T._parse_datatype_string(spark_type_for(d, overrides)[0])) for n, d in columns]
    )
    out = parsed.withColumn("__d", F.from_json(F.col("value"), read))
    for name, dtype in columns:
        src, final = spark_type_for(dtype, overrides)
        c = F.col(f"__d.{name}")
        if final == "timestamp":
            c = parse_timestamp(c)
        elif final != src:
            c = c.try_cast(final)
        out = out.withColumn(name, c)
    return out.drop("__d")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Spool files under ``path`` as ``(file_name, line_no, value)``.

    Each file is read whole (``wholetext``) so a line number is its position
    in its own file; files are small and bounded by the capture's flush size.
    """
    raw = spark.read.option("wholetext", "true").text(path).withColumn("file_name", F.element_at(F.split(F.input_file_name(), "/"), -1))
    lines = raw.select("file_name", F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n")).alias("p", "value"))
    return lines.select("file_name", (F.col("p") + 1).cast("bigint").alias("line_no"), "value")


def descriptor_for(fqn: str, columns: Sequence[tuple[str, str]], keys: Sequence[str] = ()) -> Column:
    """A ``__tb`` descriptor struct for ``fqn`` with ordered (name, source type) columns."""
    from tablesync.operators.catalog import WAREHOUSE_TYPES

    klass = "".join(part.capitalize() for part in fqn.replace("-", "_").replace(".", "_").split("_"))
    cols = [
        F.struct(
            F.lit(1 if n in keys else 0).alias("pk"),
            F.lit(n).alias("name"),
            F.lit(d).alias("dtype"),
            F.lit(WAREHOUSE_TYPES.get(d, "STRING")).alias("bq_dtype"),
            F.lit(None).cast("string").alias("proto_dtype"),
        )
        for n, d in columns
    ]
    return F.struct(
        F.lit(fqn).alias("fqn"),
        F.lit(klass).alias("proto_classname"),
        F.lit(fqn.replace(".", "_")).alias("proto_filename"),
        F.array(*cols).alias("columns"),
    )


ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


#: Events in one file of a JSON-line log.
FILE_EVENTS = 250_000


def write_changelog_json(events: DataFrame, path: str, fqn: Column, descriptor: Column) -> None:
    """Write events as JSON lines, one folder per table (``fqn=<table>``).

    Envelope first, then ``__tb``, then data columns; timestamps as ISO-8601
    with microseconds and offset; NULLs written as ``null``.  Every line repeats the
    names and the descriptor, so files are gzipped; a gzip file is read by one task,
    so each holds ``FILE_EVENTS`` lines at most.
    """
    data = cl.data_columns(events)
    out = events.select(*cl.ENVELOPE, descriptor.alias("__tb"), *data, fqn.alias("fqn"))
    (
        out.write.partitionBy("fqn")
        .option("timestampFormat", ISO_MICROS)
        .option("ignoreNullFields", "false")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", FILE_EVENTS)
        .json(path)
    )


def read_changelog_json(spark: SparkSession, path: str, data_schema: T.StructType) -> DataFrame:
    """Read JSON-line change logs back under an explicit schema, dropping ``__tb``."""
    env = [
        T.StructField("__m_op", T.StringType()),
        T.StructField("__m_ord", T.LongType()),
        T.StructField("__m_lsn", T.LongType()),
        T.StructField("__m_send_ts", T.TimestampType()),
        T.StructField("__m_size", T.LongType()),
        T.StructField("__m_wal_end", T.LongType()),
        T.StructField("__tx_lsn", T.LongType()),
        T.StructField("__tx_commit_ts", T.TimestampType()),
        T.StructField("__tx_id", T.LongType()),
    ]
    schema = T.StructType(env + list(data_schema.fields) + [T.StructField("fqn", T.StringType())])
    return spark.read.schema(schema).option("timestampFormat", ISO_MICROS).option("mode", "FAILFAST").json(path)


def delivery_gaps(files: DataFrame, threshold_s: float, bucket_seconds: int = 86_400) -> DataFrame:
    """Silences between the spool files of a database, all its tables together.

    A file is named ``FIRST-CLOSE-DB.SCHEMA.TABLE.json`` and delivered at CLOSE: 14 digits
    of date and time and six of microseconds, in UTC.  Other names are no spool files.
    """
    name = r"^\d{20}-(\d{14})(\d{6})-([^.]*)\."
    part = lambda i: F.regexp_extract("file_name", name, i)
    closed = F.try_to_timestamp(F.concat(part(1), F.lit("."), part(2)), F.lit("yyyyMMddHHmmss.SSSSSS"))
    closes = files.where(F.col("file_name").rlike(name)).select(part(3).alias("database"), closed.alias("silence_end")).distinct()
    bucket = F.floor(F.unix_seconds("silence_end") / F.lit(bucket_seconds))
    scanned = ordered.scan(closes, ["database"], ["silence_end"], bucket, previous={"silence_start": "silence_end"})
    gap = (F.unix_micros("silence_end") - F.unix_micros("silence_start")) / F.lit(1_000_000.0)
    return scanned.where(gap > threshold_s).select("database", "silence_start", "silence_end", gap.cast("double").alias("silence_s"))
