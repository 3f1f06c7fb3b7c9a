"""Synthetic, linked data at any scale, drawn with Spark's hash functions.

Every value is a pure function of (seed, table, row index, column), so the
output does not depend on partitioning, and parents are referenced by
recomputing their ids from an index instead of joining to them. Rows are
produced by ``spark.range`` or ``explode(sequence(...))``, which spread over
all executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from comanda.functions.keys import uuid_from
from comanda.operators.access import is_admin, signed_in

# Invented words used to compose names, addresses and dish names.
FIRST_NAMES = ["ana", "luis", "sofia", "mateo", "valeria", "diego", "camila", "andres", "lucia", "pablo",
               "elena", "jorge", "marta", "tomas", "irene", "raul", "nora", "ivan", "alba", "hugo"]
LAST_NAMES = ["mora", "vargas", "rojas", "solano", "jimenez", "castro", "arias", "quesada", "chaves", "brenes",
              "segura", "umana", "salas", "campos", "mena", "porras", "vindas", "zuniga", "calvo", "navarro"]
PLACE_WORDS = ["soda", "fonda", "cocina", "rincon", "sabor", "mesa", "casa", "patio", "jardin", "puerto"]
PLACE_NAMES = ["tico", "del valle", "la esquina", "central", "del mar", "la montana", "dorado", "verde",
               "la plaza", "antiguo"]
STREETS = ["avenida central", "calle real", "paseo colon", "calle 8", "avenida 2", "barrio escalante",
           "los yoses", "la sabana", "san pedro", "curridabat"]
DISHES = ["casado", "gallo pinto", "olla de carne", "arroz con pollo", "chifrijo", "sopa negra", "tamal",
          "empanada", "picadillo", "ceviche", "patacones", "tres leches"]
DISH_STYLES = ["tradicional", "de la casa", "especial", "picante", "vegetariano", "del chef", "con queso",
               "grande", "ligero", "al carbon"]
STATUSES = ["pendiente", "en camino", "entregado"]
SLOT_TIMES_MIN = list(range(12 * 60, 22 * 60 + 1, 30))  # 12:00 to 22:00 every half hour

# Rows per unit of scale.
UNIT = {"app_users": 100, "restaurants": 30, "menus": 150, "food_orders": 200, "reservations": 100}


def _draw(seed: int, table: str, idx: Column, salt: str, k: int) -> Column:
    """A uniform integer in [0, k) for row ``idx`` of ``table``."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(table), F.lit(salt), idx), F.lit(k))


def _pick(words: list[str], draw: Column) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]), (draw + 1).cast("int"))


def _id(seed: int, table: str, idx: Column) -> Column:
    return uuid_from(F.lit(f"seed{seed}"), F.lit(table), idx)


def _person(seed: int, table: str, idx: Column) -> tuple[Column, Column]:
    first = _pick(FIRST_NAMES, _draw(seed, table, idx, "first", len(FIRST_NAMES)))
    last = _pick(LAST_NAMES, _draw(seed, table, idx, "last", len(LAST_NAMES)))
    return F.initcap(F.concat_ws(" ", first, last)), F.concat_ws(".", first, last)


def generate_dataset(spark: SparkSession, scale: int, seed: int = 0,
                     now: dt.datetime = dt.datetime(2026, 1, 1)) -> dict[str, DataFrame]:
    """The five linked tables for ``scale`` units (see ``UNIT``).

    Parents are uniform; roles and statuses uniform; slots lie in the 90 days
    after ``now`` on the half hour; guests are 1 to 10.
    """
    n = {t: u * scale for t, u in UNIT.items()}
    ts = F.lit(now).cast("timestamp")

    def rows(table):
        return spark.range(n[table]).withColumnRenamed("id", "i")

    def parent(table, child, idx, salt):
        return _id(seed, table, _draw(seed, child, idx, salt, n[table]))

    i = F.col("i")
    name, handle = _person(seed, "app_users", i)
    users = rows("app_users").select(
        _id(seed, "app_users", i).alias("id"), name.alias("name"),
        F.lower(F.concat(handle, F.lit("."), i.cast("string"), F.lit("@example.com"))).alias("email"),
        F.sha2(F.concat(F.lit("pw"), i.cast("string")), 256).alias("password"),
        _pick(["client", "admin"], _draw(seed, "app_users", i, "role", 2)).alias("role"),
        ts.alias("created_at"), ts.alias("updated_at"))
    rest_name = F.initcap(F.concat_ws(" ", _pick(PLACE_WORDS, _draw(seed, "restaurants", i, "w", 10)),
                                      _pick(PLACE_NAMES, _draw(seed, "restaurants", i, "n", 10))))
    restaurants = rows("restaurants").select(
        _id(seed, "restaurants", i).alias("id"), rest_name.alias("name"),
        F.concat_ws(", ", _pick(STREETS, _draw(seed, "restaurants", i, "s", 10)),
                    (_draw(seed, "restaurants", i, "no", 500) + 1).cast("string")).alias("address"),
        parent("app_users", "restaurants", i, "owner").alias("owner_id"),
        ts.alias("created_at"), ts.alias("updated_at"))
    dish = F.concat_ws(" ", _pick(DISHES, _draw(seed, "menus", i, "d", len(DISHES))),
                       _pick(DISH_STYLES, _draw(seed, "menus", i, "s", len(DISH_STYLES))))
    menus = rows("menus").select(
        _id(seed, "menus", i).alias("id"), F.initcap(dish).alias("name"),
        F.concat(F.lit("Plato "), dish).alias("description"),
        ((_draw(seed, "menus", i, "price", 4501) + 500) / 100).cast("decimal(10,2)").alias("price"),
        parent("restaurants", "menus", i, "rest").alias("restaurant_id"),
        ts.alias("created_at"), ts.alias("updated_at"))
    orders = rows("food_orders").select(
        _id(seed, "food_orders", i).alias("id"), parent("app_users", "food_orders", i, "user").alias("user_id"),
        parent("restaurants", "food_orders", i, "rest").alias("restaurant_id"),
        _pick(STATUSES, _draw(seed, "food_orders", i, "status", 3)).alias("status"),
        ts.alias("created_at"), ts.alias("updated_at"))
    slot_min = F.element_at(F.array(*[F.lit(m) for m in SLOT_TIMES_MIN]),
                            (_draw(seed, "reservations", i, "slot", len(SLOT_TIMES_MIN)) + 1).cast("int"))
    day = F.date_trunc("day", ts) + F.make_interval(days=(_draw(seed, "reservations", i, "day", 90) + 1).cast("int"))
    reservations = rows("reservations").select(
        _id(seed, "reservations", i).alias("id"), parent("app_users", "reservations", i, "user").alias("user_id"),
        parent("restaurants", "reservations", i, "rest").alias("restaurant_id"),
        (day + F.make_interval(mins=slot_min)).cast("timestamp").alias("date"),
        (_draw(seed, "reservations", i, "guests", 10) + 1).cast("int").alias("guests"),
        ts.alias("created_at"), ts.alias("updated_at"))
    return {"app_users": users, "restaurants": restaurants, "menus": menus, "food_orders": orders,
            "reservations": reservations}


def _per_request(reqs: DataFrame, n: int) -> DataFrame:
    return reqs.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))


def generate_users(reqs: DataFrame, admins: int = 15, clients: int = 45) -> tuple[DataFrame, DataFrame]:
    """POST /auth/generate: per request, ``admins`` admins and ``clients`` clients.

    Emails carry a hash of the request id, so they differ across requests
    and from stored addresses; they are lower case.
    """
    rows = _per_request(reqs, admins + clients)
    i = F.col("i")
    first = _pick(FIRST_NAMES, F.pmod(F.xxhash64("request_id", i, F.lit("f")), F.lit(len(FIRST_NAMES))))
    last = _pick(LAST_NAMES, F.pmod(F.xxhash64("request_id", i, F.lit("l")), F.lit(len(LAST_NAMES))))
    tag = F.substring(F.sha2(F.col("request_id"), 256), 1, 12)
    new = rows.select(
        "request_id",
        uuid_from(F.lit("generated_user"), "request_id", i).alias("id"),
        F.initcap(F.concat_ws(" ", first, last)).alias("name"),
        F.lower(F.concat(first, F.lit("."), last, F.lit("."), tag, F.lit("."), i.cast("string"),
                         F.lit("@generated.example"))).alias("email"),
        F.sha2(F.concat(F.lit("generated:"), F.col("request_id"), i.cast("string")), 256).alias("password"),
        F.when(i < admins, "admin").otherwise("client").alias("role"),
        F.col("request_ts").alias("created_at"), F.col("request_ts").alias("updated_at"))
    outcomes = new.groupBy("request_id").agg(
        F.lit(201).alias("status_code"),
        F.count(F.when(F.col("role") == "admin", 1)).cast("int").alias("admins"),
        F.count(F.when(F.col("role") == "client", 1)).cast("int").alias("clients"),
        F.min(F.col("email") == F.lower("email")).alias("emails_lower"))
    return outcomes, new.drop("request_id")


def generate_restaurants(reqs: DataFrame, per_request: int = 20) -> tuple[DataFrame, DataFrame]:
    """POST /restaurants/generate: 401, 403, else 201 and venues owned by the admin."""
    status = F.when(~signed_in(), 401).when(~is_admin(), 403).otherwise(201)
    r = reqs.withColumn("status_code", status.cast("int"))
    ok = r.filter(F.col("status_code") == 201)
    i = F.col("i")
    word = _pick(PLACE_WORDS, F.pmod(F.xxhash64("request_id", i, F.lit("w")), F.lit(len(PLACE_WORDS))))
    place = _pick(PLACE_NAMES, F.pmod(F.xxhash64("request_id", i, F.lit("n")), F.lit(len(PLACE_NAMES))))
    street = _pick(STREETS, F.pmod(F.xxhash64("request_id", i, F.lit("s")), F.lit(len(STREETS))))
    new = _per_request(ok, per_request).select(
        uuid_from(F.lit("generated_restaurant"), "request_id", i).alias("id"),
        F.initcap(F.concat_ws(" ", word, place)).alias("name"),
        F.concat_ws(", ", street, (F.pmod(F.xxhash64("request_id", i), F.lit(500)) + 1).cast("string"))
        .alias("address"),
        F.col("actor_id").alias("owner_id"), F.col("request_ts").alias("created_at"),
        F.col("request_ts").alias("updated_at"))
    outcomes = r.select("request_id", "status_code",
                        F.when(F.col("status_code") == 201, per_request).otherwise(0).cast("int").alias("created"))
    return outcomes, new


def generate_menu_items(reqs: DataFrame, restaurants: DataFrame, per_request: int = 20) -> tuple[DataFrame, DataFrame]:
    """POST /menus/generate: 401, 403, 404, else 201 and dishes priced 5.00 to 50.00."""
    known = restaurants.select(F.col("id").alias("restaurant_id")).distinct().withColumn("_found", F.lit(True))
    r = reqs.join(known, "restaurant_id", "left")
    status = (F.when(~signed_in(), 401).when(~is_admin(), 403).when(F.col("_found").isNull(), 404)
              .otherwise(201))
    r = r.withColumn("status_code", status.cast("int"))
    i = F.col("i")
    dish = F.concat_ws(" ", _pick(DISHES, F.pmod(F.xxhash64("request_id", i, F.lit("d")), F.lit(len(DISHES)))),
                       _pick(DISH_STYLES, F.pmod(F.xxhash64("request_id", i, F.lit("s")), F.lit(len(DISH_STYLES)))))
    cents = F.pmod(F.xxhash64("request_id", i, F.lit("p")), F.lit(4501)) + 500
    new = _per_request(r.filter(F.col("status_code") == 201), per_request).select(
        "request_id",
        uuid_from(F.lit("generated_menu"), "request_id", i).alias("id"), F.initcap(dish).alias("name"),
        F.concat(F.lit("Plato "), dish).alias("description"), (cents / 100).cast("decimal(10,2)").alias("price"),
        "restaurant_id", F.col("request_ts").alias("created_at"), F.col("request_ts").alias("updated_at"))
    prices = new.groupBy("request_id").agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    outcomes = r.join(prices, "request_id", "left").select(
        "request_id", "status_code",
        F.when(F.col("status_code") == 201, per_request).otherwise(0).cast("int").alias("created"),
        "min_price", "max_price")
    return outcomes, new.drop("request_id")
