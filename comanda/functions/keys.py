"""Keys and ids derived by hashing, so that reruns give the same values."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from comanda.functions.text import col_


def cache_key(kind: str, c: Column | str) -> Column:
    """Lower-case hex SHA-256 of ``<kind>:<id>`` (null id gives null).

    ``concat`` is used rather than ``concat_ws`` because the latter skips nulls.
    """
    return F.sha2(F.concat(F.lit(f"{kind}:"), col_(c)), 256)


def user_cache_key(c: Column | str) -> Column:
    return cache_key("usuario", c)


def uuid_from(*parts: Column | str) -> Column:
    """A UUID-shaped id from the SHA-256 of the given parts.

    New rows take ids hashed from their request id, so tables and outcomes
    written by separate actions, or by a replayed micro-batch, agree.
    """
    h = F.sha2(F.concat_ws("\u0001", *[F.coalesce(col_(p).cast("string"), F.lit("")) for p in parts]), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
