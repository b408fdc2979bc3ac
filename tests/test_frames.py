"""Frame decoding: literal bytes, and a whole table against a plain-Python model."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablesync.operators import wal

import frame_model


FRAME_SCHEMA = "stream string, seq bigint, data_start bigint, send_time timestamp, data_size bigint, wal_end bigint, payload binary"


def frames_df(spark, payloads):
    t = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("s", i + 1, 100 + i, t, len(p), 999, bytearray(p)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, FRAME_SCHEMA)


def test_insert_with_null_and_unchanged_cells(spark):
    payload = bytes.fromhex("49000040014E000374000000013" + "76E75")
    row = wal.decode_frames(frames_df(spark, [payload])).first()
    assert row.tag == "I" and row.rel_oid == 16385
    assert [(c.kind, c.value) for c in row.new_tuple] == [("t", "7"), ("n", None), ("u", None)]


def test_begin_xid_is_unsigned(spark):
    payload = bytes.fromhex("42" + "0000000000000010" + "0000000000000000" + "FFFFFFFF")
    row = wal.decode_frames(frames_df(spark, [payload])).first()
    assert row.xid == 4_294_967_295
    assert row.commit_ts.replace(tzinfo=dt.timezone.utc) == dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)


def test_key_only_delete_and_bad_marker(spark):
    good = bytes.fromhex("44000040014B0002" + "6E" + "7400000001" + "35")
    bad = bytes.fromhex("44000040015A0001" + "6E")
    rows = {r.seq: r for r in wal.decode_frames(frames_df(spark, [good, bad])).collect()}
    assert rows[1].old_kind == "K" and [c.value for c in rows[1].old_tuple] == [None, "5"]
    assert not rows[1].bad_marker and rows[2].bad_marker


@pytest.fixture(scope="module")
def frames(small):
    return pq.read_table(os.path.join(small, "wal_frames.parquet")).to_pylist()


def test_decode_matches_model(spark, small, frames):
    got = {(r.stream, r.seq): r for r in wal.decode_frames(spark.read.parquet(f"{small}/wal_frames.parquet")).collect()}
    expected = {}
    for f in frames:
        msg = frame_model.parse(f["payload"])
        if msg is not None:
            expected[(f["stream"], f["seq"])] = msg
    assert set(got) == set(expected)
    for key, msg in expected.items():
        row = got[key]
        assert row.tag == msg["tag"]
        if msg["tag"] == "R":
            assert (row.rel_schema, row.rel_name) == (msg["rel_schema"], msg["rel_name"])
            assert [(c.key, c.name, c.type_oid, c.type_mod) for c in row.rel_columns] == msg["rel_columns"]
        if msg["tag"] == "B":
            assert (row.final_lsn, row.xid) == (msg["final_lsn"], msg["xid"])
            assert row.commit_ts.replace(tzinfo=dt.timezone.utc) == msg["commit_ts"]
        for t in ("new_tuple", "old_tuple"):
            if t in msg:
                assert [(c.kind, c.value) for c in getattr(row, t)] == msg[t]
        if msg["tag"] == "T":
            assert row.trunc_oids == msg["trunc_oids"]


def test_transactions_match_model(spark, small, frames):
    decoded = wal.decode_frames(spark.read.parquet(f"{small}/wal_frames.parquet"))
    got = {
        (r["stream"], r["seq"]): (r["__tx_lsn"], r["__tx_commit_ts"].replace(tzinfo=dt.timezone.utc), r["__tx_id"], r["__m_ord"])
        for r in wal.attach_transactions(decoded, bucket_size=50).collect()
    }
    unique = {(f["stream"], f["seq"]): f["payload"] for f in frames}
    expected = frame_model.transactions([(s, q, p) for (s, q), p in unique.items()])
    assert got == expected


def test_seq_gaps_match_model(spark, small, frames):
    got = {(r.stream, r.gap_from, r.gap_to) for r in wal.seq_gaps(spark.read.parquet(f"{small}/wal_frames.parquet"), 7).collect()}
    expected = set()
    for stream in {f["stream"] for f in frames}:
        seqs = {f["seq"] for f in frames if f["stream"] == stream}
        missing = [s for s in range(1, max(seqs) + 1) if s not in seqs]
        run = []
        for s in missing + [None]:
            if run and (s is None or s != run[-1] + 1):
                expected.add((stream, run[0], run[-1]))
                run = []
            if s is not None:
                run.append(s)
    assert got == expected


def test_framing_violations(spark):
    begin = bytes.fromhex("42" + "00" * 16 + "00000001")
    commit = bytes.fromhex("43" + "00" * 25)
    insert = bytes.fromhex("49000040014E0001" + "6E")
    payloads = [insert, begin, begin, insert, commit, insert]
    got = {(r.seq, r.violation) for r in wal.framing_violations(wal.decode_frames(frames_df(spark, payloads)), 2).collect()}
    assert got == {(1, "change_outside_tx"), (3, "begin_in_open_tx"), (6, "change_outside_tx")}


def relation(name, columns, oid=16385):
    """A Relation frame of table ``public.name``; columns are (name, type oid)."""
    body = b"R" + oid.to_bytes(4, "big") + b"public\x00" + name.encode() + b"\x00d" + len(columns).to_bytes(2, "big")
    for column, type_oid in columns:
        body += b"\x00" + column.encode() + b"\x00" + type_oid.to_bytes(4, "big") + (0xFFFFFFFF).to_bytes(4, "big")
    return body


def test_relation_guard_lets_tables_only_gain_columns(spark):
    sent = [
        relation("t", [("id", 20), ("a", 25)]),
        relation("t", [("id", 20), ("a", 25), ("b", 25)]),
        relation("t", [("id", 20), ("b", 20), ("c", 25)]),
        relation("t", [("a", 25), ("id", 20), ("b", 25), ("c", 25)]),
        relation("u", [("x", 25)], oid=7),
    ]
    frames = frames_df(spark, sent)
    got = wal.relation_guard(wal.decode_frames(frames.union(frames))).orderBy("seq").collect()
    assert [(r.fqn, r.added, r.missing, r.retyped, r.accepted) for r in got] == [
        ("s.public.t", ["id", "a"], [], [], True),
        ("s.public.t", ["b"], [], [], True),
        ("s.public.t", ["c"], ["a"], ["b"], False),
        ("s.public.t", [], [], [], True),
        ("s.public.u", ["x"], [], [], True),
    ]


def test_changes_are_not_sent_to_all_tasks(spark, small):
    frames = spark.read.parquet(f"{small}/wal_frames.parquet")
    decoded = wal.decode_frames(frames)
    relations, transactions = wal.attach_relations(decoded).persist(), wal.attach_transactions(decoded).persist()
    assert relations.count() and transactions.count()
    events = wal.change_events(decoded, relations, transactions)
    plan = events._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("rightHint=(strategy=merge)") == 4
    relations.unpersist()
    transactions.unpersist()
