"""Timestamp encodings met in capture, normalized.

* protocol times: microseconds since 2000-01-01 UTC
* ISO-8601 text with offset (``2025-01-01T06:32:07.113370+00:00``) and source
  text with zone (``2025-01-03 10:11:12.5+00``): parsed as instants
* instants to Unix microseconds, and naive timestamps to
  ``yyyy-MM-dd HH:mm:ss[.ffffff]`` text (fraction kept when present)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablesync.functions.wire import pg_timestamp


def from_protocol_micros(micros: Column) -> Column:
    """Microseconds since 2000-01-01 UTC as a timestamp."""
    return pg_timestamp(micros)


def parse_zoned(text: Column) -> Column:
    """ISO or source text with a zone offset to an instant; unparseable text gives NULL."""
    return text.try_cast("timestamp")


def unix_micros(text_or_ts: Column) -> Column:
    return F.unix_micros(text_or_ts.try_cast("timestamp"))


def naive_text(ts: Column) -> Column:
    """A timestamp without zone as ``yyyy-MM-dd HH:mm:ss``, keeping a non-zero fraction."""
    whole = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    frac = F.regexp_replace(F.date_format(ts, "SSSSSS"), "0+$", "")
    return F.when(ts.isNull(), F.lit(None)).when(frac == "", whole).otherwise(F.concat(whole, F.lit("."), frac))
