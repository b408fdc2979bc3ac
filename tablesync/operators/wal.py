"""Captured logical-replication frames to change events.

Input: one row per captured frame ``(stream, seq, data_start, send_time,
data_size, wal_end, payload)``, where ``seq`` numbers frames in arrival order
per stream.  Steps:

1. ``decode_frames``: one typed row per distinct frame (Relation, Begin,
   Insert, Update, Delete, Truncate, Commit); other tags give no row.
2. ``attach_transactions``: each change frame gets its Begin's log position,
   commit time and id, and its ordinal inside the transaction.  Changes
   outside a Begin..Commit span are dropped.
3. ``attach_relations``: each change (and each table of a truncate) gets the
   latest earlier Relation of its oid in its stream.
4. ``row_events``: I / B+U / D / T events with named text cells.

Steps 2 and 3 are ordered look-backs along ``seq``.  They run as bucketed
scans (``ordered.scan``) over ``seq div bucket`` so a busy stream or a busy
table is spread over many tasks; no window covers a whole stream.

What steps 2 and 3 return has a row for each change.  It takes little room in columns, but
not as a table sent to all tasks, so joins with it are asked to be sort-merge joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.functions import wire
from tablesync.operators import ordered

FRAME_KEY = ("stream", "seq")
CHANGE_TAGS = ("I", "U", "D", "T")
KNOWN_TAGS = ("R", "B", "I", "U", "D", "T", "C")
SEQ_BUCKET = 100_000

# Source type names by type oid, for relation columns.
TYPE_NAMES = {
    16: "boolean",
    20: "bigint",
    21: "smallint",
    23: "integer",
    25: "text",
    114: "json",
    700: "real",
    701: "double precision",
    1043: "character varying",
    1082: "date",
    1083: "time without time zone",
    1114: "timestamp without time zone",
    1184: "timestamp with time zone",
    1266: "time with time zone",
    1700: "numeric",
    3802: "jsonb",
}


def seq_bucket(size: int = SEQ_BUCKET) -> Column:
    return F.floor(F.col("seq") / F.lit(size))


def decode_frames(frames: DataFrame) -> DataFrame:
    """Typed message rows, one per distinct ``(stream, seq)`` with a known tag.

    Columns: frame metadata, ``tag``, ``rel_oid``, ``rel_schema``,
    ``rel_name``, ``rel_columns``, ``final_lsn``, ``commit_ts``, ``xid``,
    ``old_kind``, ``old_tuple``, ``new_tuple``, ``trunc_oids`` and
    ``bad_marker`` (an unexpected tuple marker or cell kind).
    """
    d = frames.dropDuplicates(list(FRAME_KEY)).withColumn("__h", F.hex("payload"))
    h = F.col("__h")
    d = d.withColumn("tag", wire.letter(h, 1)).where(F.col("tag").isin(*KNOWN_TAGS))
    tag = F.col("tag")
    # Relation: oid, schema, name, replica identity, column count, columns.
    d = d.withColumn("__schema_hex", F.when(tag == "R", wire.cstring_hex(h, 11)))
    d = d.withColumn("__name_at", F.lit(11) + F.length("__schema_hex") + 2)
    d = d.withColumn("__name_hex", F.when(tag == "R", wire.cstring_hex(h, F.col("__name_at"))))
    d = d.withColumn("__ncols_at", F.col("__name_at") + F.length("__name_hex") + 4)
    d = d.withColumn(
        "__rel",
        F.when(
            tag == "R",
            wire.relation_columns_fold(h, F.col("__ncols_at") + 4, wire.sint(h, F.col("__ncols_at"), 2)),
        ),
    )
    # Insert / Update / Delete tuples.
    d = d.withColumn("__m5", F.when(tag.isin("I", "U", "D"), wire.letter(h, 11)))
    m5 = F.col("__m5")
    has_old = tag.isin("U", "D") & m5.isin("K", "O")
    d = d.withColumn("__old", F.when(has_old, wire.tuple_fold(h, F.lit(13))))
    new_at = (
        F.when((tag == "I") | ((tag == "U") & (m5 == "N")), F.lit(13))
        .when((tag == "U") & has_old, F.col("__old.pos") + 2)
    )
    d = d.withColumn("__new_at", new_at)
    d = d.withColumn("__new_marker", F.when((tag == "U") & has_old, wire.letter(h, F.col("__old.pos"))))
    d = d.withColumn("__new", F.when(F.col("__new_at").isNotNull(), wire.tuple_fold(h, F.col("__new_at"))))
    bad = (
        ((tag == "U") & ~m5.isin("K", "O", "N"))
        | ((tag == "U") & has_old & (F.col("__new_marker") != "N"))
        | ((tag == "D") & ~m5.isin("K", "O"))
        | ((tag == "I") & (m5 != "N"))
        | F.coalesce(F.col("__old.bad"), F.lit(False))
        | F.coalesce(F.col("__new.bad"), F.lit(False))
    )
    # Truncate: relation count, options, oids.
    n_trunc = wire.sint(h, 3, 4)
    oids = F.transform(
        F.when(n_trunc > 0, F.sequence(F.lit(0), (n_trunc - 1).cast("int"))).otherwise(F.array().cast("array<int>")),
        lambda i: wire.uint(h, F.lit(13) + i * 8, 4),
    )
    return d.select(
        *FRAME_KEY,
        "data_start",
        "send_time",
        "data_size",
        "wal_end",
        "tag",
        F.when(tag.isin("R", "I", "U", "D"), wire.uint(h, 3, 4)).alias("rel_oid"),
        F.when(tag == "R", wire.utf8(F.col("__schema_hex"))).alias("rel_schema"),
        F.when(tag == "R", wire.utf8(F.col("__name_hex"))).alias("rel_name"),
        F.col("__rel.cols").alias("rel_columns"),
        F.when(tag == "B", wire.sint(h, 3, 8)).alias("final_lsn"),
        F.when(tag == "B", wire.pg_timestamp(wire.sint(h, 19, 8))).alias("commit_ts"),
        F.when(tag == "B", wire.uint(h, 35, 4)).alias("xid"),
        F.when(has_old, m5).alias("old_kind"),
        F.col("__old.cells").alias("old_tuple"),
        F.col("__new.cells").alias("new_tuple"),
        F.when(tag == "T", oids).alias("trunc_oids"),
        F.when(tag.isin("U", "D"), bad).otherwise(F.lit(False)).alias("bad_marker"),
    )


def attach_transactions(decoded: DataFrame, bucket_size: int = SEQ_BUCKET) -> DataFrame:
    """Change frames inside a transaction, with ``__tx_lsn``, ``__tx_commit_ts``, ``__tx_id``, ``__m_ord``.

    A transaction spans a Begin to the next Commit with no Begin between;
    changes after a Begin that never commits are dropped.
    The ordinal counts I, U, D and T frames from 1 within the transaction.
    One light bucketed scan over ``seq`` (no payloads) carries the last
    Begin/Commit forward and the next one backward, and counts change frames
    since the last.
    """
    light = decoded.select(*FRAME_KEY, "tag", "final_lsn", "commit_ts", "xid")
    is_marker = F.col("tag").isin("B", "C")
    marker = F.when(is_marker, F.struct("tag", "final_lsn", "commit_ts", "xid"))
    carried = ordered.scan(
        light.withColumns({"__mk": marker, "__end": F.when(is_marker, F.col("tag"))}),
        ["stream"],
        ["seq"],
        seq_bucket(bucket_size),
        forward={"__m": "__mk"},
        backward={"__next": "__end"},
        segments={"__m_ord": (F.col("tag").isin(*CHANGE_TAGS), is_marker)},
    )
    inside = carried.where(F.col("tag").isin(*CHANGE_TAGS) & (F.col("__m.tag") == "B") & (F.col("__next") == "C"))
    return inside.select(
        *FRAME_KEY,
        F.col("__m.final_lsn").alias("__tx_lsn"),
        F.col("__m.commit_ts").alias("__tx_commit_ts"),
        F.col("__m.xid").alias("__tx_id"),
        F.col("__m_ord"),
    )


def type_name(oid: Column, mod: Column) -> Column:
    """Source type name for a type oid, with length or precision from the modifier."""
    base = None
    for k, v in TYPE_NAMES.items():
        base = F.when(oid == k, F.lit(v)) if base is None else base.when(oid == k, F.lit(v))
    base = base.otherwise(F.concat(F.lit("oid:"), oid.cast("string")))
    m = mod - 4
    return (
        F.when((oid == 1043) & (mod >= 0), F.concat(base, F.lit("("), m.cast("string"), F.lit(")")))
        .when(
            (oid == 1700) & (mod >= 0),
            F.concat(base, F.lit("("), F.floor(m / 65536).cast("string"), F.lit(","), F.pmod(m, F.lit(65536)).cast("string"), F.lit(")")),
        )
        .otherwise(base)
    )


def relation_info(decoded: DataFrame) -> DataFrame:
    """Relation frames as ``(stream, seq, rel_oid, fqn, columns)`` with resolved type names."""
    rels = decoded.where(F.col("tag") == "R")
    cols = F.transform(
        "rel_columns",
        lambda c: F.struct(c["name"].alias("name"), type_name(c["type_oid"], c["type_mod"]).alias("type"), c["key"].alias("key")),
    )
    fqn = F.concat_ws(".", F.col("stream"), F.col("rel_schema"), F.col("rel_name"))
    return rels.select(
        *FRAME_KEY, "rel_oid", fqn.alias("fqn"), "rel_schema", "rel_name", cols.alias("columns")
    )


def relation_versions(decoded: DataFrame) -> DataFrame:
    """Each Relation frame starts a version of (stream, oid), valid up to the next one.

    Relation frames are few (one per schema change or session), so a window
    per relation over them alone is small.
    """
    info = relation_info(decoded)
    w = Window.partitionBy("stream", "rel_oid").orderBy("seq")
    return info.select(
        "stream",
        "rel_oid",
        F.col("seq").alias("from_seq"),
        F.lead("seq").over(w).alias("to_seq"),
        "fqn",
        "columns",
    )


def attach_relations(decoded: DataFrame, bucket_size: int = SEQ_BUCKET) -> DataFrame:
    """Each I/U/D frame and each table of a T frame with the latest earlier Relation.

    Returns ``(stream, seq, rel_oid, rel)`` where ``rel`` is
    ``struct(fqn, schema, name, columns)`` or NULL when no Relation came before.
    """
    info = relation_info(decoded).select(
        *FRAME_KEY,
        "rel_oid",
        F.struct("fqn", F.col("rel_schema").alias("schema"), F.col("rel_name").alias("name"), "columns").alias("__r"),
    )
    users = decoded.where(F.col("tag").isin("I", "U", "D")).select(*FRAME_KEY, "rel_oid")
    trunc = decoded.where(F.col("tag") == "T").select(*FRAME_KEY, F.explode("trunc_oids").alias("rel_oid"))
    rows = users.unionByName(trunc).withColumn("__r", F.lit(None).cast(info.schema["__r"].dataType))
    both = rows.withColumn("__is_rel", F.lit(False)).unionByName(info.withColumn("__is_rel", F.lit(True)))
    # A Relation frame and its users never share a seq, so seq orders them.
    scanned = ordered.scan(
        both, ["stream", "rel_oid"], ["seq", "__is_rel"], seq_bucket(bucket_size), previous={"rel": "__r"}
    )
    return scanned.where(~F.col("__is_rel")).select(*FRAME_KEY, "rel_oid", "rel")


def named_cells(names: Column, cells: Column) -> tuple[Column, Column]:
    """(map name -> text for ``n``/``t`` cells, names of ``u`` cells in order).

    Cells beyond the relation's columns, as after a lost Relation frame, have no name and are left out.
    """
    pairs = F.filter(F.arrays_zip(names.alias("name"), cells.alias("cell")), lambda p: p["name"].isNotNull() & p["cell"].isNotNull())
    sent = F.filter(pairs, lambda p: p["cell"]["kind"] != "u")
    mapping = F.map_from_entries(F.transform(sent, lambda p: F.struct(p["name"], p["cell"]["value"])))
    unchanged = F.transform(F.filter(pairs, lambda p: p["cell"]["kind"] == "u"), lambda p: p["name"])
    return mapping, unchanged


def row_events(decoded: DataFrame, relations: DataFrame) -> DataFrame:
    """I, B, U, D events per frame with named cells (``B`` only when an old tuple came).

    ``relations`` is ``attach_relations`` output; ``fqn`` is NULL when no
    Relation preceded the frame.
    """
    ch = decoded.where(F.col("tag").isin("I", "U", "D")).join(relations.hint("merge"), [*FRAME_KEY, "rel_oid"], "left")
    images = F.filter(
        F.array(
            F.when((F.col("tag") == "U") & F.col("old_tuple").isNotNull(), F.struct(F.lit("B").alias("op"), F.col("old_tuple").alias("cells"))),
            F.when(F.col("tag").isin("I", "U"), F.struct(F.col("tag").alias("op"), F.col("new_tuple").alias("cells"))),
            F.when(F.col("tag") == "D", F.struct(F.lit("D").alias("op"), F.col("old_tuple").alias("cells"))),
        ),
        lambda x: x.isNotNull(),
    )
    ev = ch.select("*", F.explode(images).alias("__img"))
    names = F.transform(F.col("rel.columns"), lambda c: c["name"])
    mapping, unchanged = named_cells(names, F.col("__img.cells"))
    return ev.select(
        *FRAME_KEY,
        F.col("__img.op").alias("op"),
        F.col("rel.fqn").alias("fqn"),
        mapping.alias("cells"),
        F.coalesce(unchanged, F.array().cast("array<string>")).alias("unchanged"),
        "rel_oid",
        "data_start",
        "send_time",
        "data_size",
        "wal_end",
        F.col("__img.cells").alias("tuple"),
        F.col("rel.columns").alias("columns"),
    )


def change_events(
    decoded: DataFrame, relations: DataFrame, transactions: DataFrame, origin: Sequence[str] = ()
) -> DataFrame:
    """Envelope-carrying change events inside transactions: I, B, U, D and one T per table.

    ``origin`` names columns of the frame to keep besides (``seq``, ``rel_oid``).
    """
    rows = row_events(decoded, relations).join(transactions.hint("merge"), list(FRAME_KEY))
    trunc = (
        decoded.where(F.col("tag") == "T")
        .select(*FRAME_KEY, "data_start", "send_time", "data_size", "wal_end", F.explode("trunc_oids").alias("rel_oid"))
        .join(relations.hint("merge"), [*FRAME_KEY, "rel_oid"], "left")
        .join(transactions.hint("merge"), list(FRAME_KEY))
        .select(
            "*",
            F.lit("T").alias("op"),
            F.col("rel.fqn").alias("fqn"),
            F.lit(None).cast("map<string,string>").alias("cells"),
            F.array().cast("array<string>").alias("unchanged"),
        )
    )
    cols = [
        "stream",
        "fqn",
        F.col("op").alias("__m_op"),
        "__m_ord",
        F.col("data_start").alias("__m_lsn"),
        F.col("send_time").alias("__m_send_ts"),
        F.col("data_size").alias("__m_size"),
        F.col("wal_end").alias("__m_wal_end"),
        "__tx_lsn",
        "__tx_commit_ts",
        "__tx_id",
        "cells",
        "unchanged",
        *origin,
    ]
    return rows.select(*cols).unionByName(trunc.select(*cols))


def unplaced_cells(decoded: DataFrame, relations: DataFrame, transactions: DataFrame) -> DataFrame:
    """Cells of change events that no column takes, one row per cell, with the reason.

    ``unknown_relation``: no Relation came before the change (a truncate, or a change
    without cells, has one row without value); ``no_column``: the tuple has more cells
    than the relation has columns.  ``position`` counts cells from 1.
    """
    known = F.coalesce(F.size("columns"), F.lit(0))
    rows = row_events(decoded, relations).where(F.col("columns").isNull() | (F.size("tuple") > known))
    cells = F.transform("tuple", lambda c, i: F.struct((i + 1).alias("position"), c["value"].alias("value")))
    beyond = rows.select(*FRAME_KEY, "fqn", "op", F.explode_outer(F.slice(cells, known + 1, F.greatest(F.size("tuple"), F.lit(1)))).alias("cell"))
    truncated = (
        decoded.where(F.col("tag") == "T").select(*FRAME_KEY, F.explode("trunc_oids").alias("rel_oid"))
        .join(relations.where(F.col("rel").isNull()), [*FRAME_KEY, "rel_oid"])
        .select(*FRAME_KEY, F.lit(None).cast("string").alias("fqn"), F.lit("T").alias("op"), F.lit(None).cast(beyond.schema["cell"].dataType).alias("cell"))
    )
    reason = F.when(F.col("fqn").isNull(), F.lit("unknown_relation")).otherwise(F.lit("no_column"))
    return beyond.unionByName(truncated).join(transactions.hint("merge"), list(FRAME_KEY)).select(
        "stream", "fqn", "__tx_lsn", "__m_ord", F.col("op").alias("__m_op"), reason.alias("reason"), "cell.position", F.lit(None).cast("string").alias("column"), "cell.value"
    )


def framing_violations(decoded: DataFrame, bucket_size: int = SEQ_BUCKET) -> DataFrame:
    """Frames that break transaction framing, one row per (frame, violation).

    ``begin_in_open_tx``: a Begin while a transaction is open;
    ``change_outside_tx``: an I, U, D or T with none open;
    ``bad_tuple_marker``: an unexpected tuple marker or cell kind.
    """
    light = decoded.select(*FRAME_KEY, "tag", "bad_marker")
    marker = F.when(F.col("tag").isin("B", "C"), F.col("tag"))
    scanned = ordered.scan(
        light.withColumn("__mk", marker), ["stream"], ["seq"], seq_bucket(bucket_size), previous={"__prev": "__mk"}
    )
    open_before = F.coalesce(F.col("__prev") == "B", F.lit(False))
    kinds = F.array(
        F.when((F.col("tag") == "B") & open_before, F.lit("begin_in_open_tx")),
        F.when(F.col("tag").isin(*CHANGE_TAGS) & ~open_before, F.lit("change_outside_tx")),
        F.when(F.col("bad_marker"), F.lit("bad_tuple_marker")),
    )
    out = scanned.select(*FRAME_KEY, F.explode(F.filter(kinds, lambda x: x.isNotNull())).alias("violation"))
    return out


def seq_gaps(frames: DataFrame, bucket_size: int = SEQ_BUCKET) -> DataFrame:
    """Runs of arrival numbers missing from each stream (between 1 and its largest seq)."""
    seqs = frames.select("stream", "seq").distinct()
    scanned = ordered.scan(seqs, ["stream"], ["seq"], seq_bucket(bucket_size), previous={"__prev": "seq"})
    prev = F.coalesce(F.col("__prev"), F.lit(0))
    gaps = scanned.where(F.col("seq") - prev > 1)
    return gaps.select(
        "stream",
        (prev + 1).cast("bigint").alias("gap_from"),
        (F.col("seq") - 1).cast("bigint").alias("gap_to"),
        (F.col("seq") - 1 - prev).cast("bigint").alias("missing"),
    )


def idle_gaps(frames: DataFrame, threshold_s: float = 60.0, bucket_seconds: int = 3600) -> DataFrame:
    """Silences longer than ``threshold_s`` between consecutive frames of a stream (by send time)."""
    light = frames.select("stream", "seq", "send_time").dropDuplicates(list(FRAME_KEY))
    bucket = F.floor(F.unix_seconds("send_time") / F.lit(bucket_seconds))
    scanned = ordered.scan(light, ["stream"], ["send_time", "seq"], bucket, previous={"__prev": "send_time"})
    gap = (F.unix_micros("send_time") - F.unix_micros("__prev")) / F.lit(1_000_000.0)
    return scanned.where(gap > threshold_s).select(
        "stream", F.col("__prev").alias("gap_start"), F.col("send_time").alias("gap_end"), gap.cast("double").alias("gap_s")
    )


def unchanged_fill(events: DataFrame, key: str = "id", bucket_seconds: int = 3600) -> DataFrame:
    """Values for ``u`` (unchanged, not sent) cells of after-images inside transactions.

    ``events`` is ``row_events`` joined to ``attach_transactions``.  For each
    ``U`` event and each column it marks unchanged, the value is that column
    in the same frame's before-image when sent as text, else in the latest
    earlier image of the same relation and key that sent it as text, else
    NULL.  Only columns that are ever marked unchanged are tracked; the look
    back is a bucketed scan per (relation, key, column).
    """
    img_rank = F.when(F.col("op") == "B", F.lit(0)).otherwise(F.lit(1))
    ev = events.withColumn("__rank", img_rank).withColumn("__key", F.col("cells").getItem(key).try_cast("bigint"))
    targets = ev.where(F.col("op") == "U").select(
        *FRAME_KEY, "fqn", "__key", "__tx_commit_ts", "__tx_id", "__m_ord", "__rank",
        F.explode("unchanged").alias("column"),
    )
    tracked = targets.select("fqn", "column").distinct()
    sent = ev.select(
        *FRAME_KEY, "fqn", "__key", "__tx_commit_ts", "__tx_id", "__m_ord", "__rank",
        F.explode(F.map_entries(F.map_filter("cells", lambda k, v: v.isNotNull()))).alias("kv"),
    ).select("*", F.col("kv.key").alias("column"), F.col("kv.value").alias("__val")).drop("kv")
    sent = sent.join(tracked, ["fqn", "column"])
    # An update may change the key, so its own before-image is looked up by frame.
    own = sent.where("__rank = 0").select(*FRAME_KEY, "column", F.col("__val").alias("__own"))
    rows = targets.withColumn("__val", F.lit(None).cast("string")).withColumn("__t", F.lit(True)).unionByName(
        sent.withColumn("__t", F.lit(False))
    )
    order = ["__tx_commit_ts", "__tx_id", "__m_ord", "__rank", "__t"]
    bucket = F.floor(F.unix_seconds("__tx_commit_ts") / F.lit(bucket_seconds))
    scanned = ordered.scan(rows, ["fqn", "__key", "column"], order, bucket, previous={"value": "__val"})
    found = scanned.where(F.col("__t")).join(own, [*FRAME_KEY, "column"], "left")
    return found.select(*FRAME_KEY, F.col("__key").alias(key), "column", F.coalesce("__own", "value").alias("value"))


def first_listings(decoded: DataFrame) -> DataFrame:
    """Every column of every relation with the frame that listed it first and its type there."""
    listed = decoded.where(F.col("tag") == "R").select("stream", "rel_oid", "seq", F.posexplode("rel_columns").alias("pos", "c"))
    return earliest_listings(listed.select("stream", "rel_oid", "c.name", "seq", "pos", "c.type_oid", "c.type_mod"))


def earliest_listings(listings: DataFrame) -> DataFrame:
    """One row per column of a relation: its earliest listing."""
    first = F.min(F.struct("seq", "pos", "type_oid", "type_mod")).alias("first")
    return listings.groupBy("stream", "rel_oid", "name").agg(first).select("stream", "rel_oid", "name", "first.*")


def relation_guard(decoded: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Whether capture may go on after each Relation frame: tables may only gain columns.

    A column is known from the first frame of its stream and relation that lists it, with
    that frame's type.  Each relation's known columns are gathered once (a table has few)
    and compared with all its frames, so no frame waits for the one before it.  ``known``
    has the ``first_listings`` of these and all earlier frames, if ``decoded`` lacks some.
    """
    frames = decoded.where(F.col("tag") == "R").dropDuplicates(list(FRAME_KEY)).select(
        *FRAME_KEY, "rel_oid", F.concat_ws(".", "stream", "rel_schema", "rel_name").alias("fqn"), F.col("rel_columns").alias("listed")
    )
    relation = ["stream", "rel_oid"]
    listings = first_listings(decoded) if known is None else known
    known = listings.groupBy(*relation).agg(
        F.sort_array(F.collect_list(F.struct("seq", "pos", "type_oid", "type_mod", "name"))).alias("known")
    )
    both = frames.join(known, relation, "left").withColumn("earlier", F.filter("known", lambda k: k["seq"] < F.col("seq")))

    def names(columns: Column) -> Column:
        return F.coalesce(F.transform(columns, lambda c: c["name"]), F.array().cast("array<string>"))

    def retyped(c: Column) -> Column:
        other = lambda k: (k["name"] == c["name"]) & ((k["type_oid"] != c["type_oid"]) | (k["type_mod"] != c["type_mod"]))
        return F.exists("earlier", other)

    checked = both.select(
        *FRAME_KEY,
        "rel_oid",
        "fqn",
        F.array_except(names(F.col("listed")), names(F.col("earlier"))).alias("added"),
        F.array_except(names(F.col("earlier")), names(F.col("listed"))).alias("missing"),
        names(F.filter("listed", retyped)).alias("retyped"),
    )
    return checked.withColumn("accepted", (F.size("missing") == 0) & (F.size("retyped") == 0))
