"""Parsing and arithmetic of dispatch times.

Dispatch times arrive as text ``MM/dd/yyyy hh:mm:ss AM`` with a two-digit month,
day and hour and AM or PM in either case. Any other shape, an impossible date or
empty text becomes NULL, so dirty rows never stop a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DISPATCH_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"
DISPATCH_TIME_SHAPE = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AaPp][Mm]$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_dispatch_time(c) -> Column:
    """Dispatch time text to a timestamp, NULL for anything not in the source shape."""
    c = _col(c)
    return F.when(c.rlike(DISPATCH_TIME_SHAPE),
                  F.try_to_timestamp(F.upper(c), F.lit(DISPATCH_TIME_FORMAT)))


def is_good_dispatch_time(c) -> Column:
    """True when non-NULL text parses as a dispatch time."""
    return parse_dispatch_time(c).isNotNull()


def seconds_between(start, end) -> Column:
    """Signed whole seconds from ``start`` to ``end``; NULL if either is NULL."""
    return F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))


def parse_time_columns(df, columns):
    """Replace each named text column by its parsed timestamp, keeping names and order."""
    return df.withColumns({c: parse_dispatch_time(c) for c in columns})
