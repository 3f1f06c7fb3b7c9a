"""Text expressions: tokens, normalized names and lengths."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A token is a maximal run of Unicode letters, marks, digits and underscore.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}_]+"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(c: Column | str) -> Column:
    """Lower-cased tokens of a text, in order, repeats kept; null gives []."""
    text = F.coalesce(F.lower(col_(c)), F.lit(""))
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), F.lit(0))


def collapse_spaces(c: Column | str) -> Column:
    """Trim, lower-case and collapse runs of white space to one space."""
    return F.lower(F.trim(F.regexp_replace(col_(c), r"\s+", " ")))


def strip_lower(c: Column | str) -> Column:
    """Remove leading and trailing white space and lower-case."""
    return F.lower(F.regexp_replace(col_(c), r"^\s+|\s+$", ""))


def code_points(c: Column | str) -> Column:
    """Length in Unicode code points (Spark counts characters, not bytes)."""
    return F.length(col_(c))


def present(c: Column | str) -> Column:
    """True for a non-null, non-empty text: the only values a patch applies."""
    c = col_(c)
    return c.isNotNull() & (c != F.lit(""))


def eq_exact(a: Column, b: Column) -> Column:
    """Equality that treats a missing value as not equal (never null)."""
    return F.coalesce(a == b, F.lit(False))
