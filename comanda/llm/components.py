"""Connected components of links between integer nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from comanda.session import run_dir
from comanda.sources.store import write_and_read


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns a and b).

    The component is its smallest node. Each round hangs every neighbour of a
    node below that node's smallest neighbour, first for larger neighbours and
    then for smaller ones, so the rounds grow with the logarithm of the longest
    chain. The links of a round are written before the next one, which keeps
    plans short and work safe when executors go. A node with very many links
    only meets its own minimum, which is aggregated before the shuffle. Links
    of a node with itself, repeated links and nulls are harmless; no links
    give no rows.
    """
    spark = links.sparkSession
    folder = run_dir(spark, "components")
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    before, step = None, 0
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = write_and_read(spark, large, f"{folder}/large-{step}")
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
        stars = write_and_read(spark, small.select("x.*").filter("a <> b").distinct(), f"{folder}/small-{step}")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, step = now, step + 1
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
