"""Explicit schemas of the stored tables.

Ids are opaque strings, instants are ``TIMESTAMP`` (UTC) and prices are
``DECIMAL(10,2)``. Reading with these schemas avoids inference and keeps
columns typed the same way whatever produced the files.
"""

from pyspark.sql import types as T

S, TS, INT, LONG, DBL = T.StringType(), T.TimestampType(), T.IntegerType(), T.LongType(), T.DoubleType()
PRICE = T.DecimalType(10, 2)


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


APP_USERS = _schema(("id", S), ("name", S), ("email", S), ("password", S), ("role", S),
                    ("created_at", TS), ("updated_at", TS))
RESTAURANTS = _schema(("id", S), ("name", S), ("address", S), ("owner_id", S),
                      ("created_at", TS), ("updated_at", TS))
MENUS = _schema(("id", S), ("name", S), ("description", S), ("price", PRICE), ("restaurant_id", S),
                ("created_at", TS), ("updated_at", TS))
RESERVATIONS = _schema(("id", S), ("user_id", S), ("restaurant_id", S), ("date", TS), ("guests", INT),
                       ("created_at", TS), ("updated_at", TS))
FOOD_ORDERS = _schema(("id", S), ("user_id", S), ("restaurant_id", S), ("status", S),
                      ("created_at", TS), ("updated_at", TS))
PRODUCTS = _schema(("id", S), ("name", S), ("description", S), ("category", S))
RESERVATION_DOCS = _schema(("_id", S), ("userId", S), ("restaurantId", S), ("date", S), ("guests", DBL),
                           ("shardkey_custom", S), ("createdAt", TS), ("updatedAt", TS), ("__v", INT))
CACHE_ENTRIES = _schema(("key", S), ("value", S), ("written_at", TS), ("ttl_seconds", LONG), ("seq", LONG))
PAYLOAD_FIELDS = ("path_id", "name", "email", "password", "role", "address", "description", "price",
                  "restaurant_id", "date", "guests", "q")
API_REQUESTS = _schema(("request_id", S), ("seq", LONG), ("received_at", TS), ("request_ts", TS),
                       ("route", S), ("actor_id", S), ("actor_role", S),
                       *[(f, S) for f in PAYLOAD_FIELDS])
OUTCOMES = _schema(("request_id", S), ("status_code", INT), ("entity_id", S))

SCHEMAS = {
    "app_users": APP_USERS,
    "restaurants": RESTAURANTS,
    "menus": MENUS,
    "reservations": RESERVATIONS,
    "food_orders": FOOD_ORDERS,
    "products": PRODUCTS,
    "reservation_docs": RESERVATION_DOCS,
    "cache_entries": CACHE_ENTRIES,
    "api_requests": API_REQUESTS,
}

# The five entity tables that requests change.
ENTITY_TABLES = ("app_users", "restaurants", "menus", "reservations", "food_orders")
