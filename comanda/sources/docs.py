"""Exports of the document store, read into the relational schemas.

The document backend names fields in camelCase, keeps ids in ``_id``,
stores booked dates as text and guest counts as JavaScript numbers. These
readers map such rows to the relational schema and set apart the rows whose
values cannot be read, with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from comanda.functions.parse import parse_instant
from comanda.sources.schemas import RESERVATIONS, SCHEMAS

RESERVATION_COLUMNS = [f.name for f in RESERVATIONS.fields]


def normalize_reservation_docs(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(normalized bookings, quarantine(_id, reason)) from a booking export.

    A date must be ISO-8601 (see :func:`parse_instant`); guests must be a
    whole number. ``shardkey_custom`` and ``__v`` are dropped.
    """
    g = F.col("guests")
    whole = g.isNotNull() & (g == F.floor(g)) & (F.abs(g) <= F.lit(2147483647))
    parsed = docs.select(
        F.col("_id").alias("id"), F.col("userId").alias("user_id"), F.col("restaurantId").alias("restaurant_id"),
        parse_instant("date").alias("date"), F.when(whole, g.cast("int")).alias("guests"),
        F.col("createdAt").alias("created_at"), F.col("updatedAt").alias("updated_at"))
    reason = F.concat_ws(",", F.when(F.col("date").isNull(), F.lit("date_unreadable")),
                         F.when(F.col("guests").isNull(), F.lit("guests_unreadable")))
    bad = F.col("date").isNull() | F.col("guests").isNull()
    good = parsed.filter(~bad).select(*RESERVATION_COLUMNS)
    quarantine = parsed.filter(bad).select(F.col("id").alias("_id"), reason.alias("reason"))
    return good, quarantine


def combine_reservations(relational: DataFrame, documents: DataFrame) -> DataFrame:
    """One row per booking id from both sources; the later update wins, ties relational."""
    rel = relational.select(*RESERVATION_COLUMNS).dropDuplicates().withColumn("_prio", F.lit(1)) \
        .withColumn("source", F.lit("relational"))
    doc = documents.select(*RESERVATION_COLUMNS).withColumn("_prio", F.lit(0)).withColumn("source", F.lit("document"))
    both = rel.unionByName(doc)
    rest = [c for c in RESERVATION_COLUMNS if c not in ("id", "updated_at")]
    best = both.groupBy("id").agg(F.max(F.struct("updated_at", "_prio", *rest, "source")).alias("b"))
    return best.select("id", *[F.col(f"b.{c}").alias(c) for c in RESERVATION_COLUMNS[1:]],
                       F.col("b.source").alias("source"))


# Field names of each entity in the document store, and the relational column each maps to.
DOCUMENT_FIELDS = {
    "app_users": {"_id": "id", "name": "name", "email": "email", "password": "password", "role": "role",
                  "createdAt": "created_at", "updatedAt": "updated_at"},
    "restaurants": {"_id": "id", "name": "name", "address": "address", "owner_id": "owner_id",
                    "createdAt": "created_at", "updatedAt": "updated_at"},
    "menus": {"_id": "id", "name": "name", "description": "description", "price": "price",
              "restaurantId": "restaurant_id", "createdAt": "created_at", "updatedAt": "updated_at"},
    "reservations": {"_id": "id", "userId": "user_id", "restaurantId": "restaurant_id", "date": "date",
                     "guests": "guests", "createdAt": "created_at", "updatedAt": "updated_at"},
    "food_orders": {"_id": "id", "userId": "user_id", "restaurantId": "restaurant_id", "status": "status",
                    "createdAt": "created_at", "updatedAt": "updated_at"},
}

# Extended JSON wraps ids, instants and decimals as {"$oid": ...}, {"$date": ...}, {"$numberDecimal": ...}.
_WRAPPED = r'^\s*\{\s*"\$(?:oid|date|numberDecimal|numberLong|numberInt|numberDouble)"\s*:\s*"?([^"}]*)"?\s*\}\s*$'


def unwrap(c) -> F.Column:
    """The inner value of an extended-JSON wrapper, or the text unchanged."""
    return F.when(c.rlike(_WRAPPED), F.regexp_extract(c, _WRAPPED, 1)).otherwise(c)


def _typed(c: F.Column, data_type) -> F.Column:
    name = data_type.typeName()
    if name == "timestamp":
        return F.coalesce(parse_instant(c), c.try_cast("timestamp"))
    if name == "integer":
        number = c.try_cast("double")
        return F.when(number == F.floor(number), number.cast("int"))
    if name == "decimal":
        return F.round(c.try_cast("decimal(38,18)"), 2).try_cast(data_type)
    return c


def read_entity(spark, entity: str, path: str, fmt: str = "parquet", profile: str = "relational"):
    """Read an export of ``entity`` from either backend into the relational schema.

    ``relational`` exports already use the relational columns. ``document``
    exports are mapped field by field (``_id`` to ``id``, camelCase to
    snake_case), extended-JSON wrappers are unwrapped, and values are typed
    with the same readers the jobs use: unreadable values become null.
    Fields the document store adds (``__v``, ``shardkey_custom``) are dropped.
    """
    target = SCHEMAS[entity]
    if profile == "relational":
        return spark.read.schema(target).format(fmt).load(path)
    fields = DOCUMENT_FIELDS[entity]
    raw = spark.read.format(fmt).load(path) if fmt == "parquet" else \
        spark.read.schema(", ".join(f"`{f}` string" for f in fields)).format(fmt).load(path)
    cols = []
    for f in target.fields:
        source = next((k for k, v in fields.items() if v == f.name), None)
        if source is None or source not in raw.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        text = unwrap(F.col(f"`{source}`").cast("string"))
        cols.append(_typed(text, f.dataType).cast(f.dataType).alias(f.name))
    return raw.select(*cols)
