"""Parsing of raw request and export text into typed values.

ANSI mode turns a failed cast into a failed job, so every parse here is a
``try_`` form guarded by a pattern and yields null for unreadable input.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from comanda.functions.text import col_

# ISO-8601 instants: a date, optionally a time with seconds and fraction, and an
# optional zone (Z or +hh:mm). Day-first and other texts are not readable.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
# A plain decimal number: optional minus sign, digits, optional fraction.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
# A whole number written as digits, optionally negative.
WHOLE_NUMBER = r"^-?[0-9]+$"
# Prices are DECIMAL(10,2): anything at or above this in absolute value is out of range.
PRICE_LIMIT = 100000000


def parse_instant(c: Column | str) -> Column:
    """ISO-8601 text to a UTC instant cut to milliseconds, else null.

    An offset or ``Z`` is converted to UTC; a zoneless text is read in the
    session zone, which the jobs keep at UTC; a date alone is midnight.
    """
    c = col_(c)
    parsed = F.date_trunc("millisecond", F.try_to_timestamp(c))
    # try_to_timestamp without a format follows the cast rules, which accept the
    # ISO forms; the pattern rejects the looser forms the cast also takes.
    return F.when(c.rlike(ISO_INSTANT), parsed)


def parse_price(c: Column | str) -> Column:
    """Plain decimal text rounded half away from zero to cents, else null.

    Values whose rounded magnitude reaches 10^8 do not fit DECIMAL(10,2) and
    also give null.
    """
    c = col_(c)
    rounded = F.round(c.try_cast("decimal(38,18)"), 2)
    in_range = F.abs(rounded) < F.lit(PRICE_LIMIT)
    return F.when(c.rlike(PLAIN_DECIMAL) & in_range, rounded.cast("decimal(10,2)"))


def parse_whole(c: Column | str) -> Column:
    """Whole-number text to an int (null when fractional, wordy or too large)."""
    c = col_(c)
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast("int"))
