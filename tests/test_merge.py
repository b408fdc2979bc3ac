"""Merge semantics on hand-written logs: the classic traps, cutoffs, ties and laws."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tablesync.operators import changelog as cl

SCHEMA = (
    "__m_op string, __m_ord bigint, __m_lsn bigint, __m_send_ts timestamp, __m_size bigint, __m_wal_end bigint, "
    "__tx_lsn bigint, __tx_commit_ts timestamp, __tx_id bigint, id bigint, v string, day timestamp"
)
T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def ev(op, hour, tx, ord_, id_=None, v=None):
    ts = T0 + dt.timedelta(hours=hour)
    return (op, ord_, tx * 10 + ord_, ts, 10, 0, tx * 10, ts, tx, id_, v, None if id_ is None else T0 + dt.timedelta(days=id_ % 3))


def log_of(spark, events):
    return spark.createDataFrame(events, SCHEMA)


def state(spark, events, at=None):
    return {(r.id, r.v) for r in cl.state_as_of(log_of(spark, events), ["id"], at).collect()}


def test_key_change_removes_old_key(spark):
    events = [ev("I", 1, 1, 1, 1, "a"), ev("B", 2, 2, 1, 1, "a"), ev("U", 2, 2, 1, 2, "a")]
    assert state(spark, events) == {(2, "a")}


def test_update_keeping_key_survives_its_before_image(spark):
    events = [ev("I", 1, 1, 1, 1, "a"), ev("B", 2, 2, 1, 1, "a"), ev("U", 2, 2, 1, 1, "b")]
    assert state(spark, events) == {(1, "b")}


def test_window_bounds_exclude_lower_and_include_upper(spark):
    events = [ev("I", 0, 1, 1, 1, "lo"), ev("I", 24, 2, 1, 2, "hi")]
    got = cl.log_window(log_of(spark, events), T0, T0 + dt.timedelta(days=1)).collect()
    assert [r.id for r in got] == [2]


def test_equal_commit_times_break_on_tx_then_ordinal(spark):
    events = [ev("U", 5, 7, 1, 1, "tx7"), ev("U", 5, 9, 1, 1, "tx9"), ev("U", 5, 9, 2, 1, "tx9-2")]
    assert state(spark, events) == {(1, "tx9-2")}


def random_log(seed: int, n: int = 40):
    rnd = random.Random(seed)
    events, live, tx = [], set(), 0
    for hour in range(n):
        tx += 1
        if hour == n // 2 and rnd.random() < 0.5:
            events.append(ev("T", hour, tx, 1))
            live.clear()
            continue
        k = rnd.randint(1, 6)
        if k in live and rnd.random() < 0.3:
            events.append(ev("D", hour, tx, 1, k, "x"))
            live.discard(k)
        elif k in live:
            events.append(ev("B", hour, tx, 1, k, "old"))
            events.append(ev("U", hour, tx, 1, k, f"v{hour}"))
        else:
            events.append(ev("I", hour, tx, 1, k, f"v{hour}"))
            live.add(k)
    return events


@settings(max_examples=4, deadline=None)
@given(seed=st.integers(0, 10_000))
def test_copies_and_order_do_not_matter(spark, seed):
    events = random_log(seed)
    rnd = random.Random(seed)
    noisy = events + rnd.sample(events, len(events) // 3)
    rnd.shuffle(noisy)
    assert state(spark, noisy) == state(spark, events)


def test_backfill_reports_each_missed_day(spark, small):
    from tablesync.plans import merging

    log = spark.read.parquet(f"{small}/loan_changes.parquet")
    days = merging.merge_backfill(spark, small, until="2025-01-22 00:00").orderBy("cutoff").collect()
    assert days and days[-1].replica_rows == cl.state_as_of(log, ["id"], "2025-01-22 00:00").count()
    assert merging.merge_backfill(spark, small, until="2025-01-02 00:00").count() == 0
