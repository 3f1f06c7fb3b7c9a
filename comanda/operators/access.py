"""Access rules, applied as columns of the request DataFrame.

Identity arrives as ``actor_id`` and ``actor_role`` columns. Every test is
null-safe: a missing role is not an admin, a missing owner matches nobody.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from comanda.functions.text import eq_exact

# Routes that need no token.
PUBLIC_ROUTES = ("POST /auth/register", "POST /auth/login", "POST /auth/generate",
                 "GET /restaurants", "GET /menus/:restaurantId")
# Routes that, with a token, also need the role 'admin'.
ADMIN_ROUTES = ("DELETE /auth/delete/:id", "POST /restaurants", "POST /menus", "PUT /menus/:id",
                "DELETE /menus/:id", "POST /menus/generate", "POST /restaurants/generate")
# Routes whose target row has an owner rule, and the table holding the target.
OWNER_ROUTES = {"PUT /restaurants/:id": "restaurants", "DELETE /restaurants/:id": "restaurants",
                "DELETE /orders/:id": "food_orders"}


def signed_in(actor_id: Column | None = None) -> Column:
    return (actor_id if actor_id is not None else F.col("actor_id")).isNotNull()


def is_admin(role: Column | None = None) -> Column:
    """Exactly 'admin'; null and differently cased roles are refused."""
    return eq_exact(role if role is not None else F.col("actor_role"), F.lit("admin"))


def is_public(route: Column | None = None) -> Column:
    route = route if route is not None else F.col("route")
    return route.isin(*PUBLIC_ROUTES) | route.rlike(r"^[A-Z]+ /search(/|$)")


def access_decisions(requests: DataFrame) -> DataFrame:
    """Sign-in and admin-role decision for every request, before any data."""
    decision = (F.when(is_public(), "allow")
                .when(~signed_in(), "deny_401")
                .when(F.col("route").isin(*ADMIN_ROUTES) & ~is_admin(), "deny_403")
                .otherwise("allow"))
    return requests.select("request_id", "route", decision.alias("decision"))


def owner_access_decisions(requests: DataFrame, restaurants: DataFrame, food_orders: DataFrame) -> DataFrame:
    """Owner rules for requests that change a restaurant or cancel an order.

    Admins may change any restaurant; only an order's own user may cancel it.
    """
    reqs = requests.filter(F.col("route").isin(*OWNER_ROUTES) & signed_in())
    owners = restaurants.select(F.col("id").alias("path_id"), F.col("owner_id").alias("_owner"),
                                F.lit("restaurants").alias("_table"), F.lit(True).alias("_found"))
    buyers = food_orders.select(F.col("id").alias("path_id"), F.col("user_id").alias("_owner"),
                                F.lit("food_orders").alias("_table"), F.lit(True).alias("_found")).distinct()
    targets = owners.unionByName(buyers)
    table = F.when(F.col("route") == "DELETE /orders/:id", "food_orders").otherwise("restaurants")
    joined = reqs.withColumn("_table", table).join(targets, ["_table", "path_id"], "left")
    owner_match = eq_exact(F.col("actor_id"), F.col("_owner"))
    decision = (F.when(F.col("_found").isNull(), "missing")
                .when(F.col("_table") == "restaurants",
                      F.when(is_admin() | owner_match, "allow").otherwise("deny_403"))
                .otherwise(F.when(owner_match, "allow").otherwise("deny_403")))
    return joined.select("request_id", "route", decision.alias("decision"))
