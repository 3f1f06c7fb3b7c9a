"""The expiring profile cache, kept as a log of timestamped entries.

``entries(key, value, written_at, ttl_seconds, seq)``: a null value marks a
deletion; an entry is live from ``written_at`` until just before
``written_at + ttl_seconds``. The governing entry of a key at a time is the
one with the greatest ``(written_at, seq)`` written at or before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from comanda.functions.keys import user_cache_key
from comanda.functions.running import with_earlier
from comanda.operators.asof import asof_latest

DEFAULT_TTL = 3600


def _live_at(at: Column, written_at: Column, ttl: Column, value: Column) -> Column:
    return value.isNotNull() & (F.unix_micros(at) < F.unix_micros(written_at) + ttl * F.lit(1_000_000))


def profile_value(users: DataFrame) -> Column:
    """A profile as JSON with exactly _id, name, email and role; nulls kept."""
    return F.to_json(F.struct(F.col("id").alias("_id"), "name", "email", "role"), {"ignoreNullFields": "false"})


def profile_entries(users: DataFrame, now: Column, ttl: int = DEFAULT_TTL) -> DataFrame:
    """One cache entry per account: hashed key, password-free JSON profile."""
    return users.select(user_cache_key("id").alias("key"), profile_value(users).alias("value"),
                        now.cast("timestamp").alias("written_at"), F.lit(ttl).cast("bigint").alias("ttl_seconds"))


def with_sequence(new: DataFrame, start: int) -> DataFrame:
    """Give appended entries unique sequence numbers after ``start``."""
    return new.withColumn("seq", F.lit(start + 1) + F.monotonically_increasing_id())


def _governed(reqs: DataFrame, entries: DataFrame) -> DataFrame:
    """Profile reads of signed-in users with the cache entry that governs them in column match."""
    r = reqs.filter(F.col("actor_id").isNotNull()).select(
        "request_id", "actor_id", "request_ts", user_cache_key("actor_id").alias("key"))
    return asof_latest(r, entries, "key", "request_ts", "written_at", "seq", ["value", "ttl_seconds"])


def _answers(match: Column) -> Column:
    return match.isNotNull() & _live_at(F.col("request_ts"), match["written_at"], match["ttl_seconds"], match["value"])


def outdated_reads(changes: DataFrame, reads: DataFrame, entries: DataFrame) -> DataFrame:
    """``changes`` (key, changed_at, ...) with outdated_reads and last_read: the reads still answered from before them.

    A read is outdated by every change between the writing of its entry and the read itself. So
    a change outdates as many reads as there are entries written before it, counted once for each of their
    reads, less the reads before it. Both are carried along time; reads and changes are never paired.
    """
    m = F.col("match")
    cached = _governed(reads, entries).filter(_answers(m)).select(
        "key", F.unix_micros(m["written_at"]).alias("written"), F.unix_micros("request_ts").alias("read"))
    # Both ends of a read come from one pass over the reads.
    ends = cached.select("key", F.inline(F.array(
        F.struct(F.col("written").alias("at"), F.lit(1).alias("open"), F.col("read").alias("last")),
        F.struct(F.col("read").alias("at"), F.lit(-1).alias("open"), F.lit(None).cast("bigint").alias("last")))))
    ends = ends.groupBy("key", "at").agg(F.sum("open").alias("open"), F.max("last").alias("last"))
    asked = changes.withColumn("at", F.unix_micros("changed_at"))
    rows = with_earlier(asked.unionByName(ends, allowMissingColumns=True), ["key"], "at", 24 * 3600 * 1_000_000,
                        sums=("open",), latest=("last",)).filter("changed_at is not null")
    count = F.coalesce("before_open", F.lit(0))
    return rows.select(*changes.columns, count.alias("outdated_reads"), F.when(count > 0, F.timestamp_micros("before_last")).alias("last_read"))


def lookup_unexpired(reqs: DataFrame, entries: DataFrame, users: DataFrame) -> DataFrame:
    """GET /auth/me answered from the newest live entry, else from the table."""
    matched, m = _governed(reqs, entries), F.col("match")
    live = _answers(m)
    accounts = users.select(F.col("id").alias("actor_id")).distinct().withColumn("_known", F.lit(True))
    out = matched.join(accounts, "actor_id", "left")
    return out.select("request_id", "key",
                      F.when(live, "cache").otherwise("table").alias("source"),
                      F.when(live, m["value"]).alias("value"),
                      (live | F.col("_known").isNotNull()).alias("found"))


def compact(entries: DataFrame, at: Column) -> DataFrame:
    """The live entry of each key at ``at``; deleted and expired keys dropped."""
    latest = (entries.filter(F.col("written_at") <= at).groupBy("key")
              .agg(F.max(F.struct("written_at", "seq", "value", "ttl_seconds")).alias("e")))
    e = F.col("e")
    return (latest.filter(_live_at(at, e["written_at"], e["ttl_seconds"], e["value"]))
            .select("key", e["value"].alias("value"), e["written_at"].alias("written_at"),
                    e["ttl_seconds"].alias("ttl_seconds"), e["seq"].alias("seq")))


def stale_entries(entries: DataFrame, users: DataFrame, at: Column) -> DataFrame:
    """Live entries whose account is gone ('no_account') or differs ('changed')."""
    live = compact(entries, at)
    accounts = users.select(user_cache_key("id").alias("key"), F.col("id").alias("user_id"),
                            F.col("name").alias("_name"), F.col("email").alias("_email"),
                            F.col("role").alias("_role"))
    j = live.join(accounts, "key", "left")
    differs = ~(F.get_json_object("value", "$.name").eqNullSafe(F.col("_name"))
                & F.get_json_object("value", "$.email").eqNullSafe(F.col("_email"))
                & F.get_json_object("value", "$.role").eqNullSafe(F.col("_role")))
    reason = F.when(F.col("user_id").isNull(), "no_account").when(differs, "changed")
    return j.select("key", "user_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def hit_rate(lookups: DataFrame, reqs: DataFrame) -> DataFrame:
    """Per UTC day of the request: profile requests, cache hits, hit rate."""
    days = reqs.select("request_id", F.to_date("request_ts").alias("day"))
    j = lookups.join(days, "request_id")
    return (j.groupBy("day").agg(F.count(F.lit(1)).alias("requests"),
                                 F.count(F.when(F.col("source") == "cache", 1)).alias("hits"))
            .withColumn("hit_rate", F.col("hits") / F.col("requests")))
