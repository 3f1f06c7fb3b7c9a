"""Graph jobs over who books and orders where."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from comanda.operators import graph, together
from comanda.session import run_dir
from comanda.sources.tables import distinct_by_id, read_table


def co_booking_communities(spark: SparkSession, root: str) -> DataFrame:
    """Connected communities of users and restaurants linked by bookings and orders."""
    edges = graph.bipartite_edges(read_table(spark, root, "reservations"), read_table(spark, root, "food_orders"))
    return graph.connected_components(spark, edges, run_dir(spark, "co_booking_communities"))


def restaurant_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of each restaurant in the user-restaurant booking graph."""
    edges = graph.bipartite_edges(distinct_by_id(read_table(spark, root, "reservations")))
    ranks = graph.pagerank(spark, edges, run_dir(spark, "restaurant_rank"))
    return ranks.filter(F.col("kind") == "restaurant").select(F.col("node_id").alias("restaurant_id"), "score")


def restaurants_used_together(spark: SparkSession, root: str, min_accounts: int = 10) -> DataFrame:
    """Which restaurants the same accounts use, as rules with support and confidence, for joint offers."""
    used = together.visits(read_table(spark, root, "reservations"), read_table(spark, root, "food_orders"))
    return together.used_together(used, min_accounts)
