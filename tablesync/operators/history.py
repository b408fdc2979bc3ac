"""What a change log tells about the past: field changes, versions at an instant, daily balances."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.operators import changelog as cl
from tablesync.operators import ordered
from tablesync.operators.keys import join_on_keys
from tablesync.operators.merge import key_history

# Text longer than this is stored out of line, and an update that leaves it alone does not send it.
INLINE_CHARS = 2000


def without_null_keys(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Events that name a row; truncates, which name none, stay."""
    named = F.lit(True)
    for key in keys:
        named = named & F.col(key).isNotNull()
    return log.where((F.col("__m_op") == "T") | named)


def _not_sent(old: Column, new: Column) -> Column:
    """Whether a NULL in an after-image means "unchanged" and not "set to NULL"."""
    return new.isNull() & F.coalesce(F.length(old) > INLINE_CHARS, F.lit(False))


def _as_text(value: Column, dtype: T.DataType) -> Column:
    return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS") if isinstance(dtype, T.TimestampType) else value.cast("string")


def field_changes(log: DataFrame, key: str = "id") -> DataFrame:
    """One row per update and column whose value differs between before- and after-image.

    Both images share position and ordinal, so one aggregation pairs them and removes
    redelivered copies; an after-image without its before-image gives no rows.
    """
    columns = cl.data_columns(log)
    image = F.struct(*columns, cl.COMMIT_TS)
    pairs = (
        log.where(F.col("__m_op").isin("B", "U"))
        .groupBy("__tx_lsn", "__m_ord")
        .agg(F.max(F.when(F.col("__m_op") == "B", image)).alias("old"), F.max(F.when(F.col("__m_op") == "U", image)).alias("new"))
        .where("old is not null and new is not null")
    )
    changes = []
    for field in log.select(*columns).schema:
        old, new = F.col(f"old.{field.name}"), F.col(f"new.{field.name}")
        differs = ~old.eqNullSafe(new)
        if isinstance(field.dataType, T.StringType):
            differs = differs & ~_not_sent(old, new)
        changes.append(
            F.when(
                differs,
                F.struct(
                    F.lit(field.name).alias("column"),
                    _as_text(old, field.dataType).alias("old_value"),
                    _as_text(new, field.dataType).alias("new_value"),
                ),
            )
        )
    found = pairs.select("*", F.explode(F.filter(F.array(*changes), lambda c: c.isNotNull())).alias("c"))
    return found.select(
        "__tx_lsn", "__m_ord", "c.column", F.col(f"new.{key}").alias(key), F.col(f"new.{cl.COMMIT_TS}").alias(cl.COMMIT_TS),
        "c.old_value", "c.new_value",
    )


def restore_unsent(log: DataFrame) -> DataFrame:
    """After-images with long text that was not sent taken from their before-image.

    Only before-images with long text are joined back, by position and ordinal.
    """
    texts = [f.name for f in log.select(*cl.data_columns(log)).schema if isinstance(f.dataType, T.StringType)]
    if not texts:
        return log
    long_text = [F.when(F.length(c) > INLINE_CHARS, F.col(c)).alias(f"__old_{c}") for c in texts]
    before = log.where(F.col("__m_op") == "B").select("__tx_lsn", "__m_ord", *long_text)
    before = before.where(F.coalesce(*[f"__old_{c}" for c in texts]).isNotNull()).dropDuplicates(["__tx_lsn", "__m_ord"])
    before = before.withColumn("__m_op", F.lit("U"))
    joined = log.join(before, ["__tx_lsn", "__m_ord", "__m_op"], "left")
    return joined.select(*[F.coalesce(c, f"__old_{c}").alias(c) if c in texts else c for c in log.columns])


def audit_versions(log: DataFrame, replica: DataFrame, keys: Sequence[str], at) -> DataFrame:
    """The row versions valid at ``at`` beside the replica's rows, with a status for each key.

    ``match``, ``changed`` (``differing`` lists the columns), ``version_only`` or ``replica_only``.
    A version stays valid until its own key changes again, so a key that an update
    renamed shows up as ``version_only``.
    """
    at = F.lit(cl.instant(at))
    columns = [c for c in cl.data_columns(log) if c not in keys]
    versions = key_history(without_null_keys(log, keys), keys)
    versions = versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    rows = replica.select(*keys, F.struct(*columns).alias("__row"))
    both = join_on_keys(versions, rows, keys, "full_outer")
    has_version, has_row = F.col("version").isNotNull(), F.col("__row").isNotNull()
    differing = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"__row.{c}")), F.lit(c)) for c in columns]), lambda c: c.isNotNull()
    )
    listed = F.when(has_version & has_row, differing).otherwise(F.array().cast("array<string>"))
    status = (
        F.when(~has_row, "version_only").when(~has_version, "replica_only").when(F.size(listed) > 0, "changed").otherwise("match")
    )
    return both.select(*keys, "version", "valid_from", "valid_to", "op", *columns, status.alias("status"), listed.alias("differing"))


def _first_midnight(ts: Column) -> Column:
    """Date of the first midnight at or after an instant."""
    day = F.to_date(ts)
    return F.when(F.date_trunc("day", ts) == ts, day).otherwise(F.date_add(day, 1))


def daily_book(log: DataFrame, repayments: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Loans, open loans and outstanding balance per product at each midnight from ``first`` to ``last``.

    Each loan version counts from the first midnight it reaches to the one it does not,
    and each repayment from its own first midnight, so the log is read once however many
    days are asked for.  The changes are summed per day and product before they are
    added up over time.
    """
    end = F.date_add(F.lit(last), 1)
    versions = key_history(without_null_keys(log, ["id"]), ["id"], closing=("I", "U", "D", "B")).select(
        "id",
        "product_id",
        (~F.coalesce("is_paid_off", F.lit(True))).alias("open"),
        (F.coalesce("amount", F.lit(0)) + F.coalesce("interest", F.lit(0))).cast("decimal(38,2)").alias("owed"),
        F.greatest(_first_midnight(F.col("valid_from")), F.lit(first)).alias("from"),
        F.least(_first_midnight(F.col("valid_to")), end).alias("until"),
    ).where("from < until")
    paid = (
        repayments.select(F.col("loan_id").alias("id"), F.greatest(_first_midnight(F.col("created_at")), F.lit(first)).alias("paid_from"), "amount")
        .where(F.col("paid_from") < end)
        .groupBy("id", "paid_from")
        .agg(F.sum("amount").cast("decimal(38,2)").alias("paid"))
    )
    none, zero = F.lit(0).cast("long"), F.lit(0).cast("decimal(38,2)")

    def steps(start: Column, loans: Column, opened: Column, balance: Column) -> Column:
        def step(day: Column, sign: int) -> Column:
            return F.struct(
                day.alias("day"), (loans * sign).alias("loans"), (opened * sign).alias("open_loans"),
                (balance * sign).cast("decimal(38,2)").alias("outstanding"),
            )

        return F.explode(F.array(step(start, 1), step(F.col("until"), -1))).alias("s")

    is_open = F.col("open").cast("long")
    entered = versions.select("product_id", steps(F.col("from"), none + 1, is_open, F.when(F.col("open"), F.col("owed")).otherwise(zero)))
    repaid = versions.where("open").join(paid, "id").where("paid_from < until")
    repaid = repaid.select("product_id", steps(F.greatest("from", "paid_from"), none, none, -F.col("paid")))
    totals = ("loans", "open_loans", "outstanding")
    daily = entered.unionByName(repaid).groupBy("product_id", "s.day").agg(*[F.sum(f"s.{c}").alias(c) for c in totals])
    # At most one row per product and day is left here.
    by_day = Window.partitionBy("product_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    book = daily.select(
        "product_id", "day", F.lead("day").over(by_day).alias("next"), *[F.sum(c).over(so_far).alias(c) for c in totals]
    ).where("loans > 0")
    days = F.explode(F.sequence("day", F.date_sub(F.coalesce("next", end), 1))).alias("day")
    return book.select(days, "product_id", "loans", "open_loans", F.col("outstanding").cast("decimal(38,2)").alias("outstanding"))


def statement(log: DataFrame, payments: DataFrame, bucket_seconds: int = 30 * 86_400) -> DataFrame:
    """Each repayment with the loan's terms in force when it was made and the balance it left.

    Loan versions and repayments are put in one order per loan, and a single scan carries
    the latest version and the sum paid forward.  A loan with very many of either is
    spread over many tasks, and no repayment is compared with more than one version.
    """
    terms = F.struct("valid_from", "valid_to", "interest_rate", F.col("amount").alias("loan_amount"), "interest", "is_paid_off")
    # Of versions that start together only the last can be in force.
    versions = key_history(without_null_keys(log, ["id"]), ["id"]).where("valid_to is null or valid_to > valid_from")
    versions = versions.select(F.col("id").alias("loan_id"), F.col("valid_from").alias("at"), F.lit(0).alias("paying"), F.lit(0).cast("bigint").alias("id"), terms.alias("__terms"))
    paid = payments.select("loan_id", F.col("created_at").alias("at"), F.lit(1).alias("paying"), "id", "amount")
    both = versions.unionByName(paid, allowMissingColumns=True)
    bucket = F.floor(F.unix_seconds("at") / F.lit(bucket_seconds))
    scanned = ordered.scan(both, ["loan_id"], ["at", "paying", "id"], bucket, forward={"terms": "__terms"}, sums={"paid": "amount"}).where("paying = 1")
    in_force = F.when(F.col("terms.valid_to").isNull() | (F.col("terms.valid_to") > F.col("at")), F.col("terms"))
    rows = scanned.withColumn("t", in_force)
    names = ("valid_from", "interest_rate", "loan_amount", "interest", "is_paid_off")
    balance = F.col("t.loan_amount").cast("decimal(38,2)") + F.col("t.interest") - F.col("paid")
    return rows.select(
        "id", "loan_id", F.col("at").alias("created_at"), "amount", *[F.col(f"t.{n}").alias(n) for n in names],
        F.col("paid").cast("decimal(38,2)").alias("paid"), balance.cast("decimal(38,2)").alias("balance"),
    )
