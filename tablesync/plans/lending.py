"""Jobs over the lending app's snapshot tables: ``users``, ``loans``, ``repayments``.

"Now" and batch bounds are parameters, never the clock, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators import lending
from tablesync.operators.changelog import instant
from tablesync.session import use_utc, work_dir
from tablesync.sources.tables import read_table

NOW = "2025-03-01 00:00"


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, root, n) for n in names]


def loan_outstanding(spark: SparkSession, root: str, now=NOW) -> DataFrame:
    """Open loans at least an hour old: total owed, repaid so far, outstanding."""
    loans, repayments = _tables(spark, root, "loans", "repayments")
    return lending.loan_outstanding(loans, repayments, now)


def loan_settle(spark: SparkSession, root: str, start="2025-02-28 00:00", end=NOW) -> DataFrame:
    """Loans a day's batch of repayments pays off; the settled loans are written back."""
    loans, repayments = _tables(spark, root, "loans", "repayments")
    decisions = lending.loan_settle(loans, repayments, start, end)
    lending.settle_loans(loans, decisions, end).write.parquet(work_dir(spark, "loans-settled"))
    return decisions


def loan_terms(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed interest and last due date per loan, with agreement flags."""
    (loans,) = _tables(spark, root, "loans")
    return lending.loan_terms(loans)


def loan_payoff_audit(spark: SparkSession, root: str) -> DataFrame:
    """Loans whose paid-off flag disagrees with their repayments."""
    loans, repayments = _tables(spark, root, "loans", "repayments")
    return lending.loan_payoff_audit(loans, repayments)


def sample_open_loans(spark: SparkSession, root: str, k: int = 100, seed: int = 42, now=NOW) -> DataFrame:
    """k random open loans at least an hour old, repeatable for a seed."""
    import datetime as dt

    (loans,) = _tables(spark, root, "loans")
    eligible = loans.where(~F.col("is_paid_off") & (F.col("created_at") <= F.lit(instant(now) - dt.timedelta(hours=1))))
    return lending.sample(eligible.select("id", "user_id", "created_at"), "id", k, seed)


def sample_active_users(spark: SparkSession, root: str, k: int = 50, seed: int = 42) -> DataFrame:
    """k random active users who have logged in, repeatable for a seed."""
    (users,) = _tables(spark, root, "users")
    eligible = users.where(F.col("is_active") & F.col("last_login").isNotNull())
    return lending.sample(eligible.select("id", "last_login"), "id", k, seed)


def user_login_touch(spark: SparkSession, root: str, day="2025-02-27", now=NOW) -> DataFrame:
    """Record a login for the borrowers of a day's new loans."""
    users, loans = _tables(spark, root, "users", "loans")
    keys = loans.where(F.to_date("created_at") == F.lit(day).cast("date")).select(F.col("user_id").alias("id"))
    at = F.lit(instant(now))
    return lending.keyed_update(users, keys, "id", {"last_login": at, "updated_at": at})


def user_soft_delete(spark: SparkSession, root: str, created_before="2025-01-01 00:00", now=NOW) -> DataFrame:
    """Soft-delete active users who never logged in and signed up before a date."""
    (users,) = _tables(spark, root, "users")
    keys = users.where(
        F.col("is_active") & F.col("last_login").isNull() & (F.col("created_at") < F.lit(instant(created_before)))
    ).select("id")
    return lending.keyed_update(users, keys, "id", {"is_active": F.lit(False), "updated_at": F.lit(instant(now))})
