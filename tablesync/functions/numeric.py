"""Numeric forms: one comparable number per value, whatever the column type.

Used to fingerprint a column on two sides (source and replica) with one
average each.  Rules by source type:

* integers, numeric, floating point: the value
* date and both timestamp types: whole seconds since 1970-01-01 UTC, floored
* both time-of-day types: hour + minute + second (a plain sum)
* boolean: 1 or 0
* json, jsonb: length of the canonical JSON text
* anything else: length in characters

NULL stays NULL.  The result type is ``decimal(38,9)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT = "decimal(38,9)"
TIME_TYPES = ("time with time zone", "time without time zone")
JSON_TYPES = ("json", "jsonb")


def numeric_form(col: Column, dtype: T.DataType, source_type: str | None = None) -> Column:
    """Numeric form of ``col`` (Spark type ``dtype``; ``source_type`` refines strings)."""
    if isinstance(dtype, T.TimestampType | T.TimestampNTZType):
        value = F.unix_seconds(col.cast("timestamp"))
    elif isinstance(dtype, T.DateType):
        value = F.unix_date(col).cast("bigint") * F.lit(86400)
    elif isinstance(dtype, T.BooleanType):
        value = F.when(col, F.lit(1)).when(~col, F.lit(0))
    elif isinstance(dtype, T.NumericType):
        value = col
    elif source_type in TIME_TYPES:
        parts = F.split(F.regexp_extract(col, r"^(\d+):(\d+):(\d+)", 0), ":")
        value = parts[0].cast("int") + parts[1].cast("int") + parts[2].cast("int")
    elif source_type in JSON_TYPES:
        value = F.char_length(F.to_json(F.parse_json(col)))
    else:
        value = F.char_length(col.cast("string"))
    return value.cast(RESULT)
