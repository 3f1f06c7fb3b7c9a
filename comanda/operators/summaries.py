"""Per-entity summaries that join a parent to its children.

Children are aggregated per parent key first and joined afterwards, so each
join carries one row per parent rather than every child row; a venue with a
large share of all bookings costs one row in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from comanda.functions.text import collapse_spaces
from comanda.sources.tables import distinct_by_id


def _count_by(df: DataFrame, key: str, name: str, alias: str | None = None) -> DataFrame:
    return (distinct_by_id(df.select("id", key)).groupBy(F.col(key).alias(alias or key))
            .agg(F.count(F.lit(1)).alias(name)))


def _zero(*names: str):
    return [F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names]


def restaurant_overview(restaurants: DataFrame, users: DataFrame, menus: DataFrame,
                        reservations: DataFrame, food_orders: DataFrame) -> DataFrame:
    owners = users.select(F.col("id").alias("owner_id"), F.col("name").alias("owner_name"))
    dishes = (menus.groupBy(F.col("restaurant_id")).agg(
        F.count(F.lit(1)).alias("dishes"), F.min("price").alias("min_price"), F.max("price").alias("max_price")))
    r = (restaurants.select(F.col("id").alias("restaurant_id"), "name", "owner_id")
         .join(owners, "owner_id", "left")
         .join(dishes, "restaurant_id", "left")
         .join(_count_by(reservations, "restaurant_id", "bookings"), "restaurant_id", "left")
         .join(_count_by(food_orders, "restaurant_id", "orders"), "restaurant_id", "left"))
    return r.select("restaurant_id", "name", "owner_name", *_zero("dishes"), "min_price", "max_price",
                    *_zero("bookings", "orders"))


def owner_portfolio(restaurants: DataFrame, users: DataFrame, reservations: DataFrame,
                    food_orders: DataFrame) -> DataFrame:
    owned = restaurants.filter(F.col("owner_id").isNotNull()).select(
        F.col("id").alias("restaurant_id"), "owner_id")
    per_rest = (owned.join(_count_by(reservations, "restaurant_id", "bookings"), "restaurant_id", "left")
                .join(_count_by(food_orders, "restaurant_id", "orders"), "restaurant_id", "left"))
    per_owner = per_rest.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("restaurants"),
        F.coalesce(F.sum("bookings"), F.lit(0)).cast("bigint").alias("bookings"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"))
    accounts = users.select(F.col("id").alias("owner_id"), "role", F.lit(True).alias("_known"))
    return per_owner.join(accounts, "owner_id", "left").select(
        "owner_id", F.col("_known").isNotNull().alias("owner_known"), "role", "restaurants", "bookings", "orders")


def user_activity_summary(users: DataFrame, reservations: DataFrame, food_orders: DataFrame) -> DataFrame:
    res = distinct_by_id(reservations.select("id", "user_id", "restaurant_id", "guests", "created_at"))
    orders = distinct_by_id(food_orders.select("id", "user_id", "restaurant_id", "created_at"))
    res_agg = res.groupBy("user_id").agg(F.count(F.lit(1)).alias("reservations"),
                                         F.sum("guests").alias("guests"), F.max("created_at").alias("_r_last"))
    ord_agg = orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"),
                                            F.max("created_at").alias("_o_last"))
    # Distinct restaurants across both tables: distinct pairs first, then a count.
    places = (res.select("user_id", "restaurant_id").unionByName(orders.select("user_id", "restaurant_id"))
              .filter(F.col("restaurant_id").isNotNull()).distinct()
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("restaurants")))
    u = (users.select(F.col("id").alias("user_id"))
         .join(res_agg, "user_id", "left").join(ord_agg, "user_id", "left").join(places, "user_id", "left"))
    return u.select("user_id", *_zero("reservations", "guests", "orders", "restaurants"),
                    F.greatest("_r_last", "_o_last").alias("last_activity"))


def menu_price_stats(menus: DataFrame) -> DataFrame:
    """Per restaurant: dishes, priced dishes, mean, lower median, non-positive.

    The exact lower median is found from counts per distinct price: one
    aggregate per (restaurant, price), then a running count over those
    distinct prices -- never a sort of every dish of a hot restaurant.
    """
    base = menus.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("dishes"), F.count("price").alias("priced"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
        F.count(F.when(F.col("price") <= 0, 1)).alias("nonpositive"))
    per_price = menus.filter(F.col("price").isNotNull()).groupBy("restaurant_id", "price") \
        .agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("restaurant_id").orderBy("price").rowsBetween(Window.unboundedPreceding, 0)
    running = per_price.withColumn("_cum", F.sum("_n").over(w)).join(
        base.select("restaurant_id", "priced"), "restaurant_id")
    median = (running.filter(F.col("_cum") >= F.ceil(F.col("priced") / 2))
              .groupBy("restaurant_id").agg(F.min("price").alias("median_price")))
    return base.join(median, "restaurant_id", "left").select(
        "restaurant_id", "dishes", "priced", "avg_price", "median_price", "nonpositive")


def orders_by_status(food_orders: DataFrame) -> DataFrame:
    """Orders per restaurant and normalized status, with the raw spellings seen."""
    o = distinct_by_id(food_orders.select("id", "restaurant_id", "status")) \
        .withColumn("status_norm", collapse_spaces("status"))
    per_raw = o.groupBy("restaurant_id", "status_norm", "status").agg(F.count(F.lit(1)).alias("_n"))
    return per_raw.groupBy("restaurant_id", "status_norm").agg(
        F.sum("_n").cast("bigint").alias("orders"), F.count(F.lit(1)).alias("raw_variants"))
