"""A plain-Python model of the replication message format, used only as a test oracle.

It walks each payload byte by byte with ``struct``; the library decodes the
same bytes with Spark column expressions, so agreement checks both.
"""

from __future__ import annotations

import datetime as dt
import struct

EPOCH_2000 = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)


def _cstr(b: bytes, i: int) -> tuple[str, int]:
    j = b.index(b"\x00", i)
    return b[i:j].decode("utf-8"), j + 1


def _tuple(b: bytes, i: int):
    (n,) = struct.unpack_from(">h", b, i)
    i += 2
    cells, bad = [], False
    for _ in range(n):
        k = chr(b[i])
        if k == "t":
            (ln,) = struct.unpack_from(">i", b, i + 1)
            cells.append(("t", b[i + 5 : i + 5 + ln].decode("utf-8")))
            i += 5 + ln
        elif k in ("n", "u"):
            cells.append((k, None))
            i += 1
        else:
            bad = True
            break
    return cells, i, bad


def parse(payload: bytes) -> dict | None:
    tag = chr(payload[0])
    out = {"tag": tag}
    if tag == "R":
        (oid,) = struct.unpack_from(">I", payload, 1)
        schema, i = _cstr(payload, 5)
        name, i = _cstr(payload, i)
        i += 1
        (n,) = struct.unpack_from(">h", payload, i)
        i += 2
        cols = []
        for _ in range(n):
            flag = payload[i]
            cname, i = _cstr(payload, i + 1)
            toid, mod = struct.unpack_from(">Ii", payload, i)
            i += 8
            cols.append((flag != 0, cname, toid, mod))
        out.update(rel_oid=oid, rel_schema=schema, rel_name=name, rel_columns=cols)
    elif tag == "B":
        lsn, ts, xid = struct.unpack_from(">qqI", payload, 1)
        out.update(final_lsn=lsn, commit_ts=EPOCH_2000 + dt.timedelta(microseconds=ts), xid=xid)
    elif tag in ("I", "U", "D"):
        (oid,) = struct.unpack_from(">I", payload, 1)
        out["rel_oid"] = oid
        marker = chr(payload[5])
        bad = False
        if tag == "I":
            out["new_tuple"], _, bad = _tuple(payload, 6)
        elif tag == "D":
            out["old_kind"] = marker
            out["old_tuple"], _, bad = _tuple(payload, 6)
            bad = bad or marker not in "KO"
        else:
            if marker in "KO":
                out["old_kind"] = marker
                out["old_tuple"], i, bad = _tuple(payload, 6)
                bad = bad or chr(payload[i]) != "N"
                out["new_tuple"], _, b2 = _tuple(payload, i + 1)
                bad = bad or b2
            elif marker == "N":
                out["new_tuple"], _, bad = _tuple(payload, 6)
            else:
                bad = True
        out["bad"] = bad
    elif tag == "T":
        (n,) = struct.unpack_from(">i", payload, 1)
        out["trunc_oids"] = list(struct.unpack_from(f">{n}I", payload, 6))
    elif tag == "C":
        pass
    else:
        return None
    return out


def transactions(frames: list[tuple[str, int, bytes]]) -> dict[tuple[str, int], tuple]:
    """(stream, seq) -> (tx_lsn, commit_ts, xid, ord) for change frames between a Begin and its Commit."""
    out = {}
    by_stream: dict[str, list] = {}
    for stream, seq, payload in frames:
        by_stream.setdefault(stream, []).append((seq, payload))
    for stream, items in by_stream.items():
        begin, waiting = None, {}
        for seq, payload in sorted(items):
            msg = parse(payload)
            if msg is None:
                continue
            if msg["tag"] == "B":
                begin, waiting = msg, {}
            elif msg["tag"] == "C":
                out |= waiting
                begin, waiting = None, {}
            elif msg["tag"] in ("I", "U", "D", "T") and begin is not None:
                waiting[(stream, seq)] = (begin["final_lsn"], begin["commit_ts"], begin["xid"], len(waiting) + 1)
    return out


# -- a tiny encoder for hand-written frames --------------------------------

def _cs(text: str) -> bytes:
    return text.encode("utf-8") + b"\x00"


def enc_tuple(cells) -> bytes:
    out = struct.pack(">h", len(cells))
    for kind, value in cells:
        if kind == "t":
            data = value.encode("utf-8")
            out += b"t" + struct.pack(">i", len(data)) + data
        else:
            out += kind.encode()
    return out


def enc_relation(oid: int, schema: str, name: str, columns) -> bytes:
    out = b"R" + struct.pack(">I", oid) + _cs(schema) + _cs(name) + b"f" + struct.pack(">h", len(columns))
    for key, col, type_oid, mod in columns:
        out += struct.pack(">b", 1 if key else 0) + _cs(col) + struct.pack(">Ii", type_oid, mod)
    return out


def enc_begin(lsn: int, micros: int, xid: int) -> bytes:
    return b"B" + struct.pack(">qqI", lsn, micros, xid)


def enc_commit() -> bytes:
    return b"C" + b"\x00" * 25


def enc_insert(oid: int, cells) -> bytes:
    return b"I" + struct.pack(">I", oid) + b"N" + enc_tuple(cells)


def enc_update(oid: int, new, old=None, kind: str = "O") -> bytes:
    head = b"U" + struct.pack(">I", oid)
    if old is not None:
        head += kind.encode() + enc_tuple(old)
    return head + b"N" + enc_tuple(new)


def enc_delete(oid: int, old, kind: str = "O") -> bytes:
    return b"D" + struct.pack(">I", oid) + kind.encode() + enc_tuple(old)


def enc_truncate(oids) -> bytes:
    return b"T" + struct.pack(">ib", len(oids), 0) + b"".join(struct.pack(">I", o) for o in oids)
