"""Loan settlement write-back and validation failure on rows the tests build."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tablesync.operators import lending, validate

T0 = dt.datetime(2025, 2, 27, tzinfo=dt.timezone.utc)
LOANS = (
    "id bigint, created_at timestamp, updated_at timestamp, amount decimal(10,2), interest decimal(10,2), "
    "is_paid_off boolean"
)
PAYMENTS = "id bigint, created_at timestamp, loan_id bigint, amount decimal(10,2)"


def test_settlement_marks_exact_payoffs_only(spark):
    loans = spark.createDataFrame(
        [
            (1, T0, T0, Decimal("100.00"), Decimal("10.00"), False),
            (2, T0, T0, Decimal("50.00"), Decimal("5.00"), False),
            (3, T0, T0, Decimal("20.00"), Decimal("2.00"), False),
        ],
        LOANS,
    )
    day = T0 + dt.timedelta(days=1)
    payments = spark.createDataFrame(
        [
            (1, T0, 1, Decimal("60.00")),
            (2, day + dt.timedelta(hours=1), 1, Decimal("50.00")),  # completes loan 1 exactly
            (3, day + dt.timedelta(hours=2), 2, Decimal("55.01")),  # one cent over for loan 2
            (4, day + dt.timedelta(hours=3), 99, Decimal("5.00")),  # no such loan
        ],
        PAYMENTS,
    )
    decisions = lending.loan_settle(loans, payments, day, day + dt.timedelta(days=1))
    got = {r.loan_id: (r.earlier_paid, r.new_paid, r.settled) for r in decisions.collect()}
    assert got == {1: (Decimal("60.00"), Decimal("50.00"), True), 2: (Decimal("0.00"), Decimal("55.01"), False)}
    after = {r.id: r for r in lending.settle_loans(loans, decisions, day + dt.timedelta(days=1)).collect()}
    assert after[1].is_paid_off and after[1].updated_at.replace(tzinfo=dt.timezone.utc) == day + dt.timedelta(days=1)
    assert not after[2].is_paid_off and not after[3].is_paid_off and len(after) == 3


def test_validation_fails_after_listing_every_mismatch(spark):
    a = spark.createDataFrame([(1, 1.0, "x"), (2, 2.0, "yy")], "id bigint, v double, s string")
    b = spark.createDataFrame([(1, 1.0, "x"), (2, 10.0, None)], "id bigint, v double, s string")
    report = validate.reconcile(a, b, ["v", "s"])
    assert {r.column: r.status for r in report.collect()} == {"v": "fail", "s": "fail"}
    with pytest.raises(AssertionError, match="2 column"):
        validate.raise_on_mismatch(report)
