"""Canonical JSON text, so two sides that print JSON differently compare equal.

Canonical form: object keys sorted by code point at every level, no white
space outside strings, strings escaping only ``"``, ``\\`` and control
characters (``\\b \\f \\n \\r \\t``, others as lower-case ``\\u00xx``), non-ASCII
and ``/`` left as they are, and numbers, ``true``, ``false`` and ``null``
exactly as written in the source text.

Spark's ``to_json(parse_json(x))`` sorts keys too but re-prints numbers
(``1.50`` becomes ``1.5``), so the canonical printer is a small Arrow-batched
pandas UDF.  Unparseable text gives NULL.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


class _Number(str):
    """A JSON number kept as its source text."""


def _print(value) -> str:
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, dict):
        items = sorted(value.items(), key=lambda kv: kv[0])
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _print(v) for k, v in items) + "}"
    if isinstance(value, list):
        return "[" + ",".join(_print(v) for v in value) + "]"
    # str, bool and None print the same in Python's json and in the canonical form
    return json.dumps(value, ensure_ascii=False)


def canonical_json_text(text: str | None) -> str | None:
    if text is None:
        return None
    try:
        parsed = json.loads(text, parse_int=_Number, parse_float=_Number, parse_constant=_Number)
    except ValueError:
        return None
    return _print(parsed)


@pandas_udf(StringType())
def _canonical(texts: pd.Series) -> pd.Series:
    return texts.map(canonical_json_text, na_action="ignore")


def canonical_json(col: Column) -> Column:
    """Canonical JSON text of a string column (see module docstring)."""
    return _canonical(col)
