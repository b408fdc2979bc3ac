"""Row events, truncate fan-out and unchanged-cell recovery on hand-written frames.

The frames below are made up for the test: one table with a key and a text
column whose long values are sometimes sent as "unchanged".
"""

from __future__ import annotations

import datetime as dt

import pytest

from tablesync.operators import wal

import frame_model as fm

FRAME_SCHEMA = "stream string, seq bigint, data_start bigint, send_time timestamp, data_size bigint, wal_end bigint, payload binary"
OID, OTHER = 100, 200
COLS = [(True, "id", 23, -1), (False, "note", 25, -1)]


def frames(spark, payloads):
    t = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("db", i + 1, 1000 + i, t + dt.timedelta(seconds=i), len(p), 5000, bytearray(p)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, FRAME_SCHEMA)


@pytest.fixture(scope="module")
def decoded(spark):
    payloads = [
        fm.enc_relation(OID, "public", "doc", COLS),                               # 1
        fm.enc_begin(10, 1_000_000, 1),                                            # 2
        fm.enc_insert(OID, [("t", "1"), ("t", "long")]),                           # 3
        fm.enc_commit(),                                                           # 4
        fm.enc_begin(20, 2_000_000, 2),                                            # 5
        fm.enc_update(OID, [("t", "1"), ("u", None)], old=[("t", "1"), ("u", None)]),  # 6
        fm.enc_commit(),                                                           # 7
        fm.enc_begin(30, 3_000_000, 3),                                            # 8
        fm.enc_update(OID, [("t", "1"), ("u", None)], old=[("t", "1"), ("t", "long2")]),  # 9
        fm.enc_update(OID, [("t", "2"), ("u", None)]),                             # 10
        fm.enc_truncate([OID, OTHER]),                                             # 11
        fm.enc_delete(OID, [("t", "1"), ("n", None)]),                             # 12
        fm.enc_commit(),                                                           # 13
    ]
    return wal.decode_frames(frames(spark, payloads)).cache()


def test_row_events(decoded):
    ev = {(r.seq, r.op): r for r in wal.row_events(decoded, wal.attach_relations(decoded)).collect()}
    assert set(ev) == {(3, "I"), (6, "B"), (6, "U"), (9, "B"), (9, "U"), (10, "U"), (12, "D")}
    assert ev[(3, "I")].cells == {"id": "1", "note": "long"} and ev[(3, "I")].unchanged == []
    assert ev[(6, "U")].cells == {"id": "1"} and ev[(6, "U")].unchanged == ["note"]
    assert ev[(12, "D")].cells == {"id": "1", "note": None}
    assert all(r.fqn == "db.public.doc" for r in ev.values())


def test_truncate_fans_out_with_shared_ordinal(decoded):
    rel = wal.attach_relations(decoded)
    tx = wal.attach_transactions(decoded)
    events = wal.change_events(decoded, rel, tx)
    t = sorted((r.fqn or "", r.__getitem__("__m_ord")) for r in events.where("__m_op = 'T'").collect())
    assert t == [("", 3), ("db.public.doc", 3)]
    ords = {(r["__m_op"], r["__tx_id"]): r["__m_ord"] for r in events.collect() if r["__tx_id"] == 3}
    assert ords == {("B", 3): 1, ("U", 3): 2, ("T", 3): 3, ("D", 3): 4}


def test_unchanged_cells_are_recovered(decoded):
    ev = wal.row_events(decoded, wal.attach_relations(decoded)).join(wal.attach_transactions(decoded), ["stream", "seq"])
    got = {(r.seq, r.id, r.column): r.value for r in wal.unchanged_fill(ev, bucket_seconds=1).collect()}
    assert got == {(6, 1, "note"): "long", (9, 1, "note"): "long2", (10, 2, "note"): None}


def test_relation_versions(spark):
    payloads = [
        fm.enc_relation(OID, "public", "doc", COLS),
        fm.enc_begin(10, 0, 1),
        fm.enc_commit(),
        fm.enc_relation(OID, "public", "doc", COLS + [(False, "amount", 1700, (10 << 16 | 2) + 4)]),
    ]
    got = [(r.from_seq, r.to_seq, [(c.name, c.type) for c in r.columns]) for r in
           wal.relation_versions(wal.decode_frames(frames(spark, payloads))).orderBy("from_seq").collect()]
    assert got[0][:2] == (1, 4) and got[1][:2] == (4, None)
    assert got[1][2][-1] == ("amount", "numeric(10,2)") and got[0][2] == [("id", "integer"), ("note", "text")]


@pytest.mark.parametrize("bucket", [1, 2, 3, 5])
def test_ordinals_do_not_depend_on_bucket_size(decoded, bucket):
    expected = {(r.seq, r["__m_ord"], r["__tx_id"]) for r in wal.attach_transactions(decoded).collect()}
    got = {(r.seq, r["__m_ord"], r["__tx_id"]) for r in wal.attach_transactions(decoded, bucket_size=bucket).collect()}
    assert got == expected
    assert {(s, o) for s, o, t in got if t == 3} == {(9, 1), (10, 2), (11, 3), (12, 4)}
