"""Numeric parsing expressions for text exports: decimal commas, percentages, integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_point(c: Column | str) -> Column:
    """Text with a point as decimal mark to double (``812.5``); anything else gives null.

    A cast alone would also take ``12d``, ``NaN`` and ``Infinity`` for numbers.
    """
    x = F.trim(_col(c))
    return F.when(x.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), x.try_cast("double"))


def decimal_comma(c: Column | str) -> Column:
    """Text with a comma as decimal mark to double (``-23,55`` is -23.55); anything else gives null."""
    return decimal_point(F.replace(_col(c), F.lit(","), F.lit(".")))


def whole_number(c: Column | str) -> Column:
    """Integer text, with or without a sign, to a long; anything else gives null."""
    x = F.trim(_col(c))
    return F.when(x.rlike(r"^[+-]?[0-9]+$"), x.try_cast("long"))


def digits_long(c: Column | str) -> Column:
    """Digit text to a long, null otherwise."""
    x = F.trim(_col(c))
    return F.when(x.rlike(r"^[0-9]+$"), x.try_cast("long"))


def percent_share(c: Column | str) -> Column:
    """``12,5%`` to 0.125: the text less ``%`` with a decimal comma, divided by 100; else null."""
    return decimal_comma(F.replace(_col(c), F.lit("%"), F.lit(""))) / 100.0


def truncated_int(c: Column | str) -> Column:
    """Float truncated toward zero to an integer; null and NaN give null."""
    x = _col(c)
    return F.when(~F.isnan(x), x.try_cast("int"))


def bounded_int(c: Column | str, lo: int, hi: int) -> Column:
    """Truncated integer kept only inside ``[lo, hi]``."""
    v = truncated_int(c)
    return F.when(v.between(lo, hi), v)


def integer_text(c: Column | str) -> Column:
    """Trimmed text made only of digits to an integer; anything else null."""
    x = F.trim(_col(c))
    return F.when(x.rlike(r"^[0-9]+$"), x.try_cast("int"))
