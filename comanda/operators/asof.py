"""As-of join: for each left row, the latest right row at or before its time.

A single window over all rows of a key would put a hot key's whole history
in one task. Instead time is cut into buckets:

1. the last right row of every (key, bucket) is found by an aggregate;
2. for every (key, bucket) that has left rows, the last right row of any
   earlier bucket is carried forward by a window over *bucket summaries*
   (one row per key and bucket, bounded by the time span, not the data);
3. inside a (key, bucket) left and right rows are merged by a window
   ordered by time, right rows first on equal times;
4. the in-bucket match wins, else the carried one.

Right rows are compared by ``(time, tiebreak)`` so equal times resolve to
the larger tiebreak (for example a write sequence number).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

DEFAULT_BUCKET_SECONDS = 3600


def asof_latest(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                tiebreak: str, payload: list[str], out: str = "match",
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``left`` with a struct column ``out`` holding the governing right row.

    The struct has fields ``right_time``, ``tiebreak`` and ``payload``; it is
    null when no right row of the key is at or before the left time.
    """
    def bucket(c):
        return F.floor(F.unix_micros(c) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")

    entry = F.struct(F.col(right_time).alias(right_time), F.col(tiebreak).alias(tiebreak),
                     *[F.col(p) for p in payload])
    r = right.select(F.col(key).alias("_k"), bucket(right_time).alias("_b"), entry.alias("_e"))
    lb = left.select(F.col(key).alias("_k"), bucket(left_time).alias("_b")).distinct()

    # 1-2: last entry per bucket, carried into each later bucket that has left rows.
    last_in_bucket = r.groupBy("_k", "_b").agg(F.max("_e").alias("_e"))
    marks = lb.select("_k", "_b", F.lit(None).cast(last_in_bucket.schema["_e"].dataType).alias("_e"),
                      F.lit(0).alias("_kind"))
    summaries = last_in_bucket.join(lb.select("_k").distinct(), "_k", "left_semi").withColumn("_kind", F.lit(1))
    w_carry = Window.partitionBy("_k").orderBy("_b", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    carried = (marks.unionByName(summaries)
               .withColumn("_carry", F.last("_e", ignorenulls=True).over(w_carry))
               .filter(F.col("_kind") == 0).select("_k", "_b", "_carry"))

    # 3: merge inside the bucket; right rows sort before left rows on equal times.
    l_rows = left.withColumn("_k", F.col(key)).withColumn("_b", bucket(left_time)) \
        .withColumn("_t", F.unix_micros(left_time)).withColumn("_kind", F.lit(1)) \
        .withColumn("_e", F.lit(None).cast(last_in_bucket.schema["_e"].dataType))
    r_rows = r.join(lb, ["_k", "_b"], "left_semi") \
        .withColumn("_t", F.unix_micros(F.col(f"_e.{right_time}"))).withColumn("_kind", F.lit(0))
    merged = l_rows.unionByName(r_rows, allowMissingColumns=True)
    w_in = (Window.partitionBy("_k", "_b").orderBy("_t", "_kind", F.col(f"_e.{tiebreak}"))
            .rowsBetween(Window.unboundedPreceding, 0))
    matched = (merged.withColumn("_in", F.last("_e", ignorenulls=True).over(w_in))
               .filter(F.col("_kind") == 1))

    # 4: in-bucket match first, else the carried entry.
    result = matched.join(carried, ["_k", "_b"], "left") \
        .withColumn(out, F.coalesce("_in", "_carry"))
    return result.select(*left.columns, out)
