"""Loan-book queries: balances, settlement, loan terms, sampling and keyed updates.

Repayments are always pre-aggregated per loan before they meet the loans
table, so a busy loan costs one partial aggregate per map task, not one
shuffle row per payment.  Money stays in exact decimals throughout.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ts(value) -> Column:
    from tablesync.operators.changelog import instant

    return F.lit(instant(value))


def total_owed() -> Column:
    """amount + interest, exactly (decimal(11,2))."""
    return (F.col("amount") + F.col("interest")).alias("total")


def paid_per_loan(repayments: DataFrame) -> DataFrame:
    """Sum of every repayment row per loan (double entries count)."""
    return repayments.groupBy(F.col("loan_id")).agg(F.sum("amount").alias("paid"))


def loan_outstanding(loans: DataFrame, repayments: DataFrame, now, min_age=dt.timedelta(hours=1)) -> DataFrame:
    """Unpaid loans at least ``min_age`` old: total, paid so far and the balance."""
    from tablesync.operators.changelog import instant

    cutoff = instant(now) - min_age
    open_loans = loans.where(~F.col("is_paid_off") & (F.col("created_at") <= F.lit(cutoff)))
    paid = paid_per_loan(repayments)
    joined = open_loans.select(F.col("id").alias("loan_id"), total_owed()).join(paid, "loan_id", "left")
    paid_col = F.coalesce(F.col("paid"), F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)")
    return joined.select(
        "loan_id",
        F.col("total").cast("decimal(11,2)").alias("total"),
        paid_col.alias("paid"),
        (F.col("total") - paid_col).cast("decimal(21,2)").alias("outstanding"),
    )


def loan_settle(loans: DataFrame, repayments: DataFrame, batch_start, batch_end) -> DataFrame:
    """Which loans a batch of new repayments pays off exactly.

    One pass over repayments up to ``batch_end`` splits earlier and new
    payments per loan; only loans with a new payment and a loans row remain.
    """
    start, end = _ts(batch_start), _ts(batch_end)
    is_new = (F.col("created_at") >= start) & (F.col("created_at") < end)
    sums = repayments.where(F.col("created_at") < end).groupBy("loan_id").agg(
        F.sum(F.when(~is_new, F.col("amount"))).alias("earlier"),
        F.sum(F.when(is_new, F.col("amount"))).alias("new"),
    ).where(F.col("new").isNotNull())
    zero = F.lit(0).cast("decimal(20,2)")
    joined = sums.join(loans.select(F.col("id").alias("loan_id"), total_owed()), "loan_id")
    earlier = F.coalesce(F.col("earlier"), zero).cast("decimal(20,2)")
    new = F.col("new").cast("decimal(20,2)")
    return joined.select(
        "loan_id",
        earlier.alias("earlier_paid"),
        new.alias("new_paid"),
        F.col("total").cast("decimal(11,2)").alias("total"),
        ((earlier + new) == F.col("total")).alias("settled"),
    )


def keyed_update(table: DataFrame, keys: DataFrame, key: str, assignments: dict[str, Column]) -> DataFrame:
    """Set ``assignments`` on rows whose ``key`` is in ``keys``; others unchanged.

    ``keys`` is reduced to distinct values and left-joined, so keys absent
    from the table do nothing and no row is added or removed.
    """
    hits = keys.select(F.col(key).alias("__k")).distinct().withColumn("__hit", F.lit(True))
    joined = table.join(hits, table[key] == hits["__k"], "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    out = [
        (F.when(hit, assignments[c]).otherwise(F.col(c)).cast(table.schema[c].dataType) if c in assignments else F.col(c)).alias(c)
        for c in table.columns
    ]
    return joined.select(*out)


def settle_loans(loans: DataFrame, decisions: DataFrame, batch_time) -> DataFrame:
    """Mark settled loans paid off, stamping ``updated_at`` with the batch time."""
    settled = decisions.where(F.col("settled")).select(F.col("loan_id").alias("id"))
    return keyed_update(loans, settled, "id", {"is_paid_off": F.lit(True), "updated_at": _ts(batch_time)})


def loan_terms(loans: DataFrame) -> DataFrame:
    """Recompute interest (half away from zero, two places) and last due date; compare."""
    interest = F.round(F.col("amount") * F.col("interest_rate") / F.lit(100), 2).cast("decimal(10,2)")
    last_due = F.date_add(F.col("first_due_date"), F.col("duration").cast("int"))
    return loans.select(
        "id",
        interest.alias("interest"),
        last_due.alias("last_due_date"),
        F.coalesce(F.col("interest") == interest, F.lit(False)).alias("interest_ok"),
        F.coalesce(F.col("last_due_date") == last_due, F.lit(False)).alias("last_due_ok"),
    )


def sample(df: DataFrame, key: str, k: int, seed: int) -> DataFrame:
    """``k`` rows, uniformly at random but repeatable: the smallest seeded key hashes.

    A top-k over a 64-bit hash of (seed, key) plans as a per-partition top-k
    plus one small merge, never a full sort.
    """
    return df.orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key)).limit(k)


def loan_payoff_audit(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Loans whose paid-off flag disagrees with their repayments."""
    paid = paid_per_loan(repayments)
    joined = loans.select(F.col("id").alias("loan_id"), "is_paid_off", total_owed()).join(paid, "loan_id", "left")
    paid_col = F.coalesce(F.col("paid"), F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)")
    issue = (
        F.when(paid_col > F.col("total"), F.lit("overpaid"))
        .when(F.col("is_paid_off") & (paid_col < F.col("total")), F.lit("underpaid"))
        .when(~F.col("is_paid_off") & (paid_col == F.col("total")), F.lit("unflagged"))
    )
    return joined.select(
        "loan_id",
        "is_paid_off",
        F.col("total").cast("decimal(11,2)").alias("total"),
        paid_col.alias("paid"),
        issue.alias("issue"),
    ).where(F.col("issue").isNotNull())
