"""The raw request log: redeliveries, lateness and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from comanda.sources.schemas import API_REQUESTS

SESSION_GAP_MINUTES = 30
LATE_AFTER_SECONDS = 600


def lag_seconds() -> F.Column:
    return (F.unix_micros("received_at") - F.unix_micros("request_ts")) / F.lit(1e6)


def dedupe(requests: DataFrame) -> DataFrame:
    """One row per request_id with every column, the delivery count and the lag.

    Copies are identical, so each column is taken from any copy; the
    aggregate is partial before the shuffle, so a request delivered many
    times costs one row per partition.
    """
    cols = [f.name for f in API_REQUESTS.fields if f.name != "request_id"]
    return (requests.groupBy("request_id")
            .agg(*[F.first(c).alias(c) for c in cols], F.count(F.lit(1)).alias("deliveries"))
            .withColumn("lag_seconds", lag_seconds()))


def late_report(reqs: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC arrival day and route: requests, late ones and the largest lag."""
    lag = lag_seconds()
    return (reqs.groupBy(F.to_date("received_at").alias("day"), "route")
            .agg(F.count(F.lit(1)).alias("requests"), F.count(F.when(lag > late_after, 1)).alias("late"),
                 F.max(lag).alias("max_lag_seconds")))


def sessions(reqs: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions of each signed-in actor: a gap over ``gap_minutes`` starts a new one.

    Two steps keep a very active actor from landing in one task: sessions
    are first formed within (actor, day) groups with ``session_window``, then
    the partial sessions of an actor -- one or a few per day -- are chained
    across day boundaries by a window over those partial sessions only.
    """
    gap = f"{gap_minutes} minutes"
    r = reqs.filter(F.col("actor_id").isNotNull()).select(
        "actor_id", "route", "request_ts", F.to_date("request_ts").alias("_day"))
    partial = (r.groupBy("actor_id", "_day", F.session_window("request_ts", gap).alias("_w"))
               .agg(F.min("request_ts").alias("start"), F.max("request_ts").alias("end"),
                    F.count(F.lit(1)).alias("n"), F.collect_set("route").alias("routes")))
    w = Window.partitionBy("actor_id").orderBy("start", "end")
    gap_us = gap_minutes * 60 * 1_000_000
    new_session = F.coalesce(
        F.unix_micros("start") - F.unix_micros(F.lag("end").over(w)) > gap_us, F.lit(True)).cast("int")
    chained = partial.withColumn("_new", new_session).withColumn(
        "_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (chained.groupBy("actor_id", "_sid")
            .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"),
                 F.sum("n").cast("bigint").alias("requests"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("routes")))).cast("bigint").alias("routes"))
            .drop("_sid"))
