"""Approximate aggregates with bounded memory per group.

* Distinct diners: a mergeable HyperLogLog sketch per restaurant
  (``hll_sketch_agg``); for small groups the sketch keeps its exact list of
  hashed coupons, so counts up to a few hundred are exact.
* Lead-time quantiles: ``percentile_approx``, a Greenwald-Khanna summary whose
  rank error is at most ``n / accuracy``, for groups of every size.
* Heavy hitters: Misra-Gries summaries of ``k`` counters built per partition
  on Arrow batches and merged with one aggregate. The estimate plus the sum
  of all decrements is an upper bound at most ``N / (k + 1)`` above the true
  count (Agarwal et al., *Mergeable Summaries*, 2012).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from comanda.sources.tables import distinct_by_id

HLL_LG_K = 14          # 2^14 registers: relative standard error about 0.8%
QUANTILE_ACCURACY = 10000  # rank error at most n / 10000
HEAVY_HITTER_COUNTERS = 2000  # error bound N / 2001, under 0.05% of occurrences


def distinct_diners(reservations: DataFrame) -> DataFrame:
    """Estimated distinct users and exact distinct bookings per restaurant."""
    res = distinct_by_id(reservations.select("id", "user_id", "restaurant_id"))
    return (res.groupBy("restaurant_id")
            .agg(F.round(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K))).cast("bigint").alias("diners"),
                 F.count(F.lit(1)).alias("bookings")))


def lead_time_quantiles(reservations: DataFrame) -> DataFrame:
    """p50, p90, p99 of (slot - booking time) in hours, and the exact count.

    A quantile q is the value at rank ceil(q * n), with a rank error of at most
    n / 10000. Summaries are merged after a partial step on each partition, so a
    popular restaurant doesn't gather in one task.
    """
    res = distinct_by_id(reservations.select("id", "restaurant_id", "date", "created_at")) \
        .withColumn("lead", (F.unix_micros("date") - F.unix_micros("created_at")) / F.lit(3.6e9))
    q = F.percentile_approx("lead", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (res.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("restaurant_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def _misra_gries(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        decrement = 0
        for batch in batches:
            counts = counts.add(batch["item"].value_counts(), fill_value=0).astype("int64")
            if len(counts) > k:
                # Subtract the (k+1)-th largest count from every counter; at
                # least k+1 counters lose that much, bounding total decrement.
                threshold = int(counts.nlargest(k + 1).iloc[-1])
                counts = counts - threshold
                counts = counts[counts > 0]
                decrement += threshold
        out = pd.DataFrame({"item": counts.index.astype(str), "count": counts.values.astype("int64"),
                            "decrement": 0})
        yield pd.concat([out, pd.DataFrame({"item": [None], "count": [0], "decrement": [decrement]})])
    return summarize


def heavy_hitters(items: DataFrame, n: int, k: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Top ``n`` items of column ``item`` by an upper-bound estimate of their count.

    Each partition keeps at most ``k`` counters; the merged estimate of an
    item is the sum of its partition counters plus all partitions'
    decrements, which is never below its true count and at most
    ``N / (k + 1)`` above it.
    """
    summaries = items.select(F.col("item").cast("string").alias("item")).mapInPandas(
        _misra_gries(k), "item string, count long, decrement long")
    # One number per partition, summed: the bound added to every estimate.
    total_decrement = summaries.agg(F.coalesce(F.sum("decrement"), F.lit(0))).first()[0]
    merged = (summaries.filter(F.col("item").isNotNull()).groupBy("item")
              .agg((F.sum("count") + F.lit(int(total_decrement))).alias("est_count")))
    top = merged.orderBy(F.desc("est_count"), F.asc("item")).limit(n)
    ranked = top.agg(F.sort_array(F.collect_list(
        F.struct(F.negative("est_count").alias("neg"), "item", "est_count"))).alias("t"))
    return ranked.select(F.posexplode("t").alias("pos", "x")).select(
        (F.col("pos") + 1).cast("int").alias("rank"), F.col("x.item").alias("term"),
        F.col("x.est_count").cast("bigint").alias("est_count"))
