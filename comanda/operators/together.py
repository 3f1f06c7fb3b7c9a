"""Restaurants that the same accounts use, as rules for joint offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from comanda.session import run_dir
from comanda.sources.store import write_and_read


def visits(reservations: DataFrame, food_orders: DataFrame) -> DataFrame:
    """``(user_id, restaurant_id)``, once for each account and restaurant that share a booking or an order."""
    pair = ["user_id", "restaurant_id"]
    return reservations.select(*pair).unionByName(food_orders.select(*pair)).distinct()


def used_together(used: DataFrame, min_accounts: int = 10) -> DataFrame:
    """Rules from the groups of restaurants that at least ``min_accounts`` accounts all use.

    Every member of a group is the consequent of one rule, with the other members as its antecedent.
    Columns: antecedent, consequent, accounts, support, confidence and lift.
    """
    spark = used.sparkSession
    folder = run_dir(spark, "used_together")
    # A restaurant that too few accounts use is in no group.
    common = write_and_read(spark, used.groupBy("restaurant_id").agg(F.count("*").alias("users")).filter(F.col("users") >= min_accounts),
                            f"{folder}/common")
    total = used.select("user_id").distinct().count()
    visited = write_and_read(spark, used.join(common.select("restaurant_id"), "restaurant_id", "left_semi").select(
        "user_id", "restaurant_id"), f"{folder}/visited")
    groups = common.select(F.array("restaurant_id").alias("items"), F.col("users").alias("freq"))
    # Each account's groups grow by one later restaurant at a time, as long as enough accounts use the whole group.
    users, size = visited.select("user_id", F.array("restaurant_id").alias("items")), 1
    while True:
        size += 1
        longer = users.alias("a").join(visited.alias("b"), F.col("a.user_id").eqNullSafe(F.col("b.user_id"))
                                       & (F.col("b.restaurant_id") > F.element_at("a.items", -1))).select(
            "a.user_id", F.array_append("a.items", F.col("b.restaurant_id")).alias("items"))
        found = write_and_read(spark, longer.groupBy("items").agg(F.count("*").alias("freq")).filter(F.col("freq") >= min_accounts),
                               f"{folder}/groups-{size}")
        if found.isEmpty():
            break
        groups = groups.unionByName(found)
        users = write_and_read(spark, longer.join(found, "items", "left_semi").select("user_id", "items"), f"{folder}/users-{size}")
    rules = groups.filter(F.size("items") > 1).select(
        "items", F.col("freq").alias("accounts"), F.explode("items").alias("consequent")).withColumn(
        "antecedent", F.array_remove("items", F.col("consequent")))
    known = rules.join(groups.select(F.col("items").alias("antecedent"), F.col("freq").alias("with_antecedent")), "antecedent").join(
        common.withColumnRenamed("restaurant_id", "consequent"), "consequent")
    confidence = F.col("accounts") / F.col("with_antecedent")
    return known.select("antecedent", "consequent", "accounts", (F.col("accounts") / total).alias("support"),
                        confidence.alias("confidence"), (confidence / (F.col("users") / total)).alias("lift"))
