"""Deterministic surrogate keys.

A key is the lower-case hex MD5 of its parts joined by ``-``. Each part is the
raw value as text (integers in decimal, timestamps as ``yyyy-MM-dd HH:mm:ss+00``)
with NULL as empty text, so NULL and empty text give the same key. Facts and
dimensions build their keys with these same expressions, so they always join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY_SEPARATOR = "-"
NULL_KEY_PART = ""


def key_part(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(NULL_KEY_PART))


def timestamp_key_text(c) -> Column:
    """A timestamp rendered as key text, ``2021-01-04 10:00:00+00``; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.concat(F.date_format(c, "yyyy-MM-dd HH:mm:ss"), F.lit("+00"))


def surrogate_key(*parts) -> Column:
    """MD5 of the parts joined by the separator, NULL parts as empty text."""
    return F.md5(F.concat_ws(KEY_SEPARATOR, *[key_part(p) for p in parts]))


def fill_sentinels(df, columns):
    """NULL becomes 'none' in text columns and -1 in integer columns; empty text stays."""
    fills = {}
    for name in columns:
        kind = df.schema[name].dataType
        if isinstance(kind, T.StringType):
            fills[name] = F.coalesce(F.col(name), F.lit("none"))
        elif isinstance(kind, (T.IntegerType, T.LongType, T.ShortType)):
            fills[name] = F.coalesce(F.col(name), F.lit(-1).cast(kind))
    return df.withColumns(fills)
