"""Change-log building blocks.

A change log holds one row per captured event: the nine envelope columns
below, then the source row's data columns (all nullable).  Events are ordered
by ``(__tx_commit_ts, __tx_id, __m_ord)``; an update's before-image ``B``
shares its ordinal with the after-image ``U`` and sorts just before it.

Everything here is a plain ``DataFrame -> DataFrame`` function so Catalyst can
push the window bounds into the Parquet scan and prune commit-date partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The nine envelope columns, in log order.
ENVELOPE = (
    "__m_op",
    "__m_ord",
    "__m_lsn",
    "__m_send_ts",
    "__m_size",
    "__m_wal_end",
    "__tx_lsn",
    "__tx_commit_ts",
    "__tx_id",
)
COMMIT_TS = "__tx_commit_ts"
COMMIT_DATE = "__tx_commit_date"
EVENT_ORDER = ("__tx_commit_ts", "__tx_id", "__m_ord")
EVENT_IDENTITY = ("__tx_lsn", "__m_ord", "__m_op")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

# Helper column: 0 for a before-image, 1 otherwise, so B sorts before its U.
_RANK = "__m_rank"


def instant(value: str | dt.datetime | None) -> dt.datetime | None:
    """Parse ``'2025-01-20 00:00'``-style text (UTC unless an offset is given)."""
    if value is None or isinstance(value, dt.datetime):
        if value is not None and value.tzinfo is None:
            return value.replace(tzinfo=dt.timezone.utc)
        return value
    parsed = dt.datetime.fromisoformat(value)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=dt.timezone.utc)
    return parsed


def collected_instant(value: dt.datetime | None) -> dt.datetime | None:
    """A timestamp collected from Spark as an aware UTC instant.

    ``collect()`` returns timestamps as naive datetimes in the Python
    process's local zone, so a naive value is read as local time.
    """
    if value is None:
        return None
    return value.astimezone(dt.timezone.utc)


def data_columns(df: DataFrame) -> list[str]:
    """Source-row columns: everything but the envelope (by exact name) and helpers."""
    helpers = set(ENVELOPE) | {COMMIT_DATE, _RANK}
    return [c for c in df.columns if c not in helpers]


def strip_envelope(df: DataFrame) -> DataFrame:
    """Drop exactly the nine envelope columns; any other ``__`` column stays."""
    return df.drop(*[c for c in ENVELOPE if c in df.columns])


def with_commit_date(df: DataFrame) -> DataFrame:
    """Add the UTC day of the commit time, the log's partition column."""
    return df.withColumn(COMMIT_DATE, F.to_date(F.col(COMMIT_TS)))


def with_rank(df: DataFrame) -> DataFrame:
    if _RANK in df.columns:
        return df
    return df.withColumn(_RANK, F.when(F.col("__m_op") == "B", F.lit(0)).otherwise(F.lit(1)))


def position(df: DataFrame | None = None) -> Column:
    """Full event position as a comparable struct (needs ``with_rank``)."""
    return F.struct(
        F.col("__tx_commit_ts").alias("ts"),
        F.col("__tx_id").alias("tx"),
        F.col("__m_ord").alias("ord"),
        F.col(_RANK).alias("rank"),
    )


def _date_bounds(df: DataFrame, lo: dt.datetime | None, hi: dt.datetime | None) -> Column | None:
    """Literal partition predicates, so a day-partitioned log is pruned at planning."""
    if COMMIT_DATE not in df.columns:
        return None
    cond = None
    if lo is not None:
        cond = F.col(COMMIT_DATE) >= F.lit(lo.astimezone(dt.timezone.utc).date())
    if hi is not None:
        upper = F.col(COMMIT_DATE) <= F.lit(hi.astimezone(dt.timezone.utc).date())
        cond = upper if cond is None else cond & upper
    return cond


def up_to(log: DataFrame, hi) -> DataFrame:
    """Events committed at or before ``hi``."""
    hi = instant(hi)
    cond = F.col(COMMIT_TS) <= F.lit(hi)
    bounds = _date_bounds(log, None, hi)
    return log.where(cond if bounds is None else bounds & cond)


def log_window(log: DataFrame, lo, hi, ops: Iterable[str] | None = ("I", "U", "D")) -> DataFrame:
    """Events with ``lo < commit <= hi`` (and op in ``ops``); copies are kept."""
    lo, hi = instant(lo), instant(hi)
    cond = (F.col(COMMIT_TS) > F.lit(lo)) & (F.col(COMMIT_TS) <= F.lit(hi))
    if ops is not None:
        cond = cond & F.col("__m_op").isin(list(ops))
    bounds = _date_bounds(log, lo, hi)
    return log.where(cond if bounds is None else bounds & cond)


def latest_truncate(log: DataFrame, hi) -> DataFrame:
    """One row: position of the greatest ``T`` at or before ``hi``, else the epoch."""
    last = up_to(log, hi).where(F.col("__m_op") == "T").agg(
        F.max(F.struct(*[F.col(c) for c in EVENT_ORDER])).alias("b")
    )
    return last.select(
        F.coalesce(F.col("b.__tx_commit_ts"), F.lit(EPOCH)).alias("barrier_ts"),
        F.col("b.__tx_id").alias("barrier_tx_id"),
        F.col("b.__m_ord").alias("barrier_ord"),
    )


def after_last_truncate(events: DataFrame, keep_truncates: bool = False) -> DataFrame:
    """Drop every event at or before the greatest ``T`` of ``events``.

    The barrier is a scalar subquery (one aggregate row), compared by full
    event order, so rows written after a truncate in its own transaction stay.
    """
    ev = with_rank(events)
    barrier = ev.where(F.col("__m_op") == "T").agg(F.max(position()).alias("b")).scalar()
    # One subquery reference: with no truncate the comparison is NULL, which keeps the row.
    kept = ev.where(F.coalesce(position() > barrier, F.lit(True)))
    if not keep_truncates:
        kept = kept.where(F.col("__m_op") != "T")
    return kept


def last_per_key(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each key's greatest event by full order; identical copies collapse.

    ``row_number() = 1`` plans as a WindowGroupLimit on both sides of the
    shuffle, so a hot key is cut to one row per map task before it moves.
    """
    ev = with_rank(events)
    order = [F.col(c).desc() for c in (*EVENT_ORDER, _RANK)]
    w = Window.partitionBy(*keys).orderBy(*order)
    return ev.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def dedup_events(log: DataFrame) -> DataFrame:
    """One row per event identity ``(__tx_lsn, __m_ord, __m_op)``; copies are identical."""
    return log.dropDuplicates(list(EVENT_IDENTITY))


def live_rows(last: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows whose deciding event is an insert or after-image, data columns only."""
    cols = list(columns) if columns is not None else data_columns(last)
    return last.where(F.col("__m_op").isin("I", "U")).select(*cols)


def state_as_of(log: DataFrame, keys: Sequence[str], at=None) -> DataFrame:
    """Rebuild the table at instant ``at`` from the log alone.

    Events after the last truncate compete per key; a ``B`` is a delete of its
    key placed just before its ``U``; the winner's op decides whether the row
    lives.  Independent of row order and of redelivered copies.
    """
    events = log if at is None else up_to(log, at)
    cols = data_columns(log)
    return live_rows(last_per_key(after_last_truncate(events), keys), cols)


def drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in (_RANK, "__rn") if c in df.columns])
