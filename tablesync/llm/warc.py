"""WARC archives written and read by Spark tasks.

Each record is a gzip member of its own, so an archive can be read from any of
its members. The reader takes byte ranges of the files: a task scans its range
for the gzip magic number, checks every place found by decoding the member's
header and the WARC version line, and owns the records that start in the range.
The magic number may also occur by chance inside compressed data. Such a place
fails the check and its bytes go back to the member they belong to, across the
end of the range where need be.

Files are read and written through Spark's text source with a binary separator,
so any file system that Spark knows will do. Their names must not end in ``.gz``:
Hadoop would then decode them as one stream that cannot be split.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.sizes import counted_side

MAGIC = b"\x1f\x8b\x08"
_GZIP = 31  # zlib's window setting for gzip members
#: An empty gzip member: what Spark's text writer puts after each record, invisible to readers of the archive.
_SEPARATOR = b"\x1f\x8b\x08\x00\x00\x00\x00\x00\x00\x03\x03\x00\x00\x00\x00\x00\x00\x00\x00\x00"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELDS = "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary"
_NAMES = [f.split()[0] for f in _FIELDS.split(", ")]


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(identifier: str, uri: str | None, payload: bytes, first: str | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<{identifier}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if uri is None else "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in uri),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Refers-To": None if first is None else f"<{first}>",
        "WARC-Profile": None if first is None else _REVISIT,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    packer = zlib.compressobj(5, zlib.DEFLATED, _GZIP)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_warc(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    uri_column: str = "url",
    html_column: str = "html",
    revisit_bytes: int = 0,
    date: str = "2025-01-01T00:00:00Z",
) -> None:
    """Write one record per row of ``pages`` to archives in the new folder ``path``.

    The payload is the page in UTF-8; a NULL page is empty. Of pages with equal
    payloads of at least ``revisit_bytes`` bytes the one with the largest id is a
    response and the others are revisits that refer to it and hold no payload;
    rows that share the largest id are all responses. Record ids are
    ``urn:page:<id>``, with nothing after the colon for a NULL id.
    """
    payload = F.coalesce(F.col(html_column), F.lit(""))
    rows = pages.select(
        F.col(id_column).alias("id"), F.col(uri_column).cast("string").alias("uri"), payload.alias("html"), F.sha1(payload).alias("digest")
    )
    repeated = (
        rows.where(F.octet_length("html") >= revisit_bytes)
        .groupBy("digest")
        .agg(F.max("id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    named = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    marked = rows.join(counted_side(repeated), "digest", "left").select(
        named("id").alias("id"), "uri", F.col("html").cast("binary").alias("html"),
        F.when(F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first")), named("first")).alias("first"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500).to_pydict()
                records = [_record(*row, date) for row in zip(part["id"], part["uri"], part["html"], part["first"])]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])

    archive = marked.mapInArrow(run, "record binary").select(F.col("record").cast("string"))
    archive.write.option("encoding", "ISO-8859-1").option("lineSep", _SEPARATOR.decode("latin-1")).text(path)


class _Member:
    """A gzip member that is being decoded; it ends where its checksum does."""

    def __init__(self):
        self.decoder, self.out = zlib.decompressobj(_GZIP), []

    def feed(self, data: bytes) -> bool:
        """Decode ``data``; false if it cannot belong to a member with a WARC record."""
        try:
            self.out.append(self.decoder.decompress(data))
        except zlib.error:
            return False
        return b"WARC/".startswith(self.out[0][:5]) if len(self.out) == 1 else True

    @property
    def ended(self) -> bool:
        return self.decoder.eof

    @property
    def content(self) -> bytes:
        return b"".join(self.out)


def _parse(record: bytes) -> tuple:
    """The fields of a response or revisit record, from its headers and HTTP block."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _headers(head)
    block = rest[: int(fields.get("content-length", len(rest)))]
    http, _, payload = block.partition(b"\r\n\r\n") if "http" in fields.get("content-type", "") else (b"", b"", block)
    kind, declared = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    uri, refers = fields.get("warc-target-uri"), fields.get("warc-refers-to", "").strip("<>") or None
    identifier = fields.get("warc-record-id", "").strip("<>")
    if kind == "revisit":
        size = _headers(http).get("content-length")
        return identifier, kind, uri, refers, None if size is None else int(size), declared, None
    return identifier, kind, uri, refers, len(payload), _digest(payload), payload


def _headers(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _assemble(pieces: Iterator[tuple[object, bytes]]) -> Iterator[tuple[object, bytes | None, list[bytes]]]:
    """Records from the stretches between magic numbers, in file order.

    ``pieces`` are (range, stretch). Yields (range, record, []) for whole records and
    (range, None, stretches) for what a neighbouring range has to complete.
    """
    here, member, held = None, None, []

    def rest():
        return [(here, None, held)] if held else []

    for place, piece in pieces:
        if place != here:
            yield from rest()
            here, member, held = place, None, []
        fresh = _Member()
        if member is not None and member.feed(MAGIC + piece):
            held.append(piece)
        elif fresh.feed(MAGIC + piece):
            yield from rest()
            member, held = fresh, [piece]
        else:
            member = None
            held.append(piece)
        if member is not None and member.ended:
            if member.content:
                yield here, member.content, []
            member, held = None, []
    yield from rest()


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives below ``path``, read in parallel byte ranges.

    Columns: record_id, record_type, target_uri, refers_to, payload_bytes,
    payload_digest (bare base32 SHA-1) and payload. Size and digest of a response
    are computed from the payload read; a revisit has a NULL payload and gives the
    size and digest its headers state. A folder without records gives no rows,
    and a record cut off at the end of its file is left out.
    """
    stretches = (
        spark.read.option("encoding", "ISO-8859-1")
        .option("lineSep", MAGIC.decode("latin-1"))
        .text(path)
        .select(F.col("value").cast("binary").alias("piece"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    )

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for _, record, _ in _assemble(_pieces(batches)):
            if record is not None:
                rows.append(_parse(record))
                size += len(record)
            if size > 1 << 24:
                yield _batch(rows)
                rows, size = [], 0
        if rows:
            yield _batch(rows)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for order, ((file, start), _, left) in enumerate(_assemble(_pieces(batches))):
            if left:
                yield pa.RecordBatch.from_pylist([{"file": file, "start": start, "part": order, "pieces": left}], _CUT)

    def stitch(ranges: pd.DataFrame) -> pd.DataFrame:
        ordered = ranges.sort_values(["start", "part"])
        pieces = ((0, piece) for own in ordered["pieces"] for piece in own)
        return pd.DataFrame([_parse(record) for _, record, _ in _assemble(pieces) if record], columns=_NAMES, dtype=object)

    across = stretches.mapInArrow(cut, "file string, start long, part long, pieces array<binary>")
    return stretches.mapInArrow(whole, _FIELDS).unionByName(across.groupBy("file").applyInPandas(stitch, _FIELDS))


_CUT = pa.schema([("file", pa.string()), ("start", pa.int64()), ("part", pa.int64()), ("pieces", pa.list_(pa.binary()))])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], bytes]]:
    """((file, range start), stretch) in order, without what stands before a file's first magic number."""
    here = None
    for batch in batches:
        for piece, file, start in zip(*(c.to_pylist() for c in batch.columns)):
            if here != (file, start):
                here = (file, start)
                if start == 0:
                    continue
            yield here, piece


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=_NAMES)
