"""Text clean-up shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_upper(c) -> Column:
    """Trimmed and upper-cased text, so case and surrounding spaces don't split groups."""
    return F.upper(F.trim(_col(c)))


def trimmed(c) -> Column:
    return F.trim(_col(c))


def zip5(c) -> Column:
    """Five-digit ZIP: ZIP+4 keeps its first five, one to four digits are zero-padded.

    Anything else, empty text or NULL gives NULL.
    """
    t = F.trim(_col(c))
    return (F.when(t.rlike(r"^\d{5}(-\d{4})?$"), F.substring(t, 1, 5))
             .when(t.rlike(r"^\d{1,4}$"), F.lpad(t, 5, "0")))


def strip_space(c) -> Column:
    """Remove leading and trailing white space (blanks, tabs, form feeds, line ends)."""
    return F.btrim(_col(c), F.lit(" \t\n\x0b\f\r"))


def strict_int(c) -> Column:
    """Text to a 32-bit integer when it is an optional sign and decimal digits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("int"))
