"""Exact global ranks without gathering the data in one task.

Rows are range-partitioned on the ordering column and numbered inside each
partition; a partition's offset is the number of rows in the partitions
before it, found from one count per partition. The partitioned copy is
written out first so that the counts and the numbering see the same split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def global_rank(df: DataFrame, order_col: str, work: str, partitions: int | None = None) -> DataFrame:
    """``df`` with a 1-based ``rank`` column in ascending ``order_col`` order."""
    spark = df.sparkSession
    n_parts = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    parted = df.repartitionByRange(n_parts, order_col).withColumn("_part", F.spark_partition_id())
    parted.write.mode("errorifexists").parquet(work)
    stored = spark.read.parquet(work)
    counts = sorted(stored.groupBy("_part").count().collect())  # one row per partition
    offsets, total = [], 0
    for part, n in counts:
        offsets.append((part, total))
        total += n
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset long")
    w = Window.partitionBy("_part").orderBy(order_col)
    return (stored.join(F.broadcast(offset_df), "_part")  # one row per partition
            .withColumn("rank", F.col("_offset") + F.row_number().over(w))
            .drop("_part", "_offset"))
