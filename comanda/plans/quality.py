"""Data-rule jobs: validation with accepted and quarantined outputs, orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from comanda.operators import quality
from comanda.session import run_dir
from comanda.sources.schemas import ENTITY_TABLES
from comanda.sources.store import write_parquet
from comanda.sources.tables import read_table


def _split_and_report(spark: SparkSession, checked: DataFrame, job: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Write valid rows and quarantined rows apart; return the verdict per row."""
    out = run_dir(spark, job)
    # The checked rows are written once; accepted and quarantined rows are read from them.
    stored = spark.read.parquet(write_parquet(checked, f"{out}/checked"))
    write_parquet(stored.filter("valid").drop("errors", "valid", *extra), f"{out}/accepted")
    write_parquet(stored.filter(~F.col("valid")).drop("valid"), f"{out}/quarantine")
    return stored.select("id", "errors", *extra, "valid")


def _with_valid(sql: str) -> str:
    """Add the ``valid`` column to a statement giving ``id, errors, ...``."""
    return f"SELECT *, len(errors) = 0 AS valid FROM ({sql})"


def validate_users(spark: SparkSession, root: str) -> DataFrame:
    """Every stored account checked against the account rules."""
    return _split_and_report(spark, quality.validate_users(read_table(spark, root, "app_users")), "validate_users")


VALIDATE_USERS_SQL = _with_valid("""
SELECT id, list_sort(list_filter([
  CASE WHEN name IS NULL THEN 'name_missing' END,
  CASE WHEN length(name) > 255 THEN 'name_too_long' END,
  CASE WHEN email IS NULL THEN 'email_missing' END,
  CASE WHEN length(email) > 255 THEN 'email_too_long' END,
  CASE WHEN (SELECT count(*) FROM app_users b WHERE b.email = a.email) > 1 THEN 'email_duplicate' END,
  CASE WHEN password IS NULL THEN 'password_missing' END,
  CASE WHEN role IS NULL THEN 'role_missing' END,
  CASE WHEN role NOT IN ('client', 'admin') THEN 'role_invalid' END], lambda x: x IS NOT NULL)) AS errors
FROM app_users a
""")


def validate_restaurants(spark: SparkSession, root: str) -> DataFrame:
    """Every stored restaurant checked against the venue rules."""
    checked = quality.validate_restaurants(read_table(spark, root, "restaurants"), read_table(spark, root, "app_users"))
    return _split_and_report(spark, checked, "validate_restaurants")


VALIDATE_RESTAURANTS_SQL = _with_valid("""
SELECT id, list_sort(list_filter([
  CASE WHEN name IS NULL THEN 'name_missing' END,
  CASE WHEN length(name) > 100 THEN 'name_too_long' END,
  CASE WHEN address IS NULL THEN 'address_missing' END,
  CASE WHEN owner_id IS NULL THEN 'owner_missing' END,
  CASE WHEN owner_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_users u WHERE u.id = r.owner_id)
       THEN 'owner_unknown' END], lambda x: x IS NOT NULL)) AS errors
FROM restaurants r
""")


def validate_menus(spark: SparkSession, root: str) -> DataFrame:
    """Every stored dish checked against the dish rules."""
    checked = quality.validate_menus(read_table(spark, root, "menus"), read_table(spark, root, "restaurants"))
    return _split_and_report(spark, checked, "validate_menus")


VALIDATE_MENUS_SQL = _with_valid("""
SELECT id, list_sort(list_filter([
  CASE WHEN name IS NULL THEN 'name_missing' END,
  CASE WHEN length(name) > 100 THEN 'name_too_long' END,
  CASE WHEN price IS NULL THEN 'price_missing' END,
  CASE WHEN NOT EXISTS (SELECT 1 FROM restaurants r WHERE r.id = m.restaurant_id)
       THEN 'restaurant_unknown' END], lambda x: x IS NOT NULL)) AS errors
FROM menus m
""")


def validate_reservations(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct stored booking checked for missing parents, with copies."""
    checked = quality.validate_reservations(*[read_table(spark, root, t) for t in
                                              ("reservations", "app_users", "restaurants")])
    return _split_and_report(spark, checked, "validate_reservations", ("copies",))


VALIDATE_RESERVATIONS_SQL = _with_valid("""
WITH d AS (SELECT *, count(*) AS copies FROM reservations GROUP BY ALL)
SELECT id, list_sort(list_filter([
  CASE WHEN NOT EXISTS (SELECT 1 FROM app_users u WHERE u.id = d.user_id) THEN 'user_unknown' END,
  CASE WHEN NOT EXISTS (SELECT 1 FROM restaurants r WHERE r.id = d.restaurant_id) THEN 'restaurant_unknown' END],
  lambda x: x IS NOT NULL)) AS errors, copies
FROM d
""")


def validate_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct stored order checked for parents and status, with copies."""
    checked = quality.validate_orders(*[read_table(spark, root, t) for t in
                                        ("food_orders", "app_users", "restaurants")])
    return _split_and_report(spark, checked, "validate_orders", ("copies",))


VALIDATE_ORDERS_SQL = _with_valid("""
WITH d AS (SELECT *, count(*) AS copies FROM food_orders GROUP BY ALL)
SELECT id, list_sort(list_filter([
  CASE WHEN NOT EXISTS (SELECT 1 FROM app_users u WHERE u.id = d.user_id) THEN 'user_unknown' END,
  CASE WHEN NOT EXISTS (SELECT 1 FROM restaurants r WHERE r.id = d.restaurant_id) THEN 'restaurant_unknown' END,
  CASE WHEN status IS NULL THEN 'status_missing' END],
  lambda x: x IS NOT NULL)) AS errors, copies
FROM d
""")


def orphan_report(spark: SparkSession, root: str) -> DataFrame:
    """Children whose parent is missing, for each of the six links."""
    return quality.orphan_report({t: read_table(spark, root, t) for t in ENTITY_TABLES})


ORPHAN_REPORT_SQL = """
WITH links AS (
  SELECT 'restaurants.owner_id' AS link, id, owner_id AS fk,
         owner_id IN (SELECT id FROM app_users) AS found FROM (SELECT DISTINCT ON (id) * FROM restaurants)
  UNION ALL SELECT 'reservations.user_id', id, user_id, user_id IN (SELECT id FROM app_users)
    FROM (SELECT DISTINCT ON (id) * FROM reservations)
  UNION ALL SELECT 'food_orders.user_id', id, user_id, user_id IN (SELECT id FROM app_users)
    FROM (SELECT DISTINCT ON (id) * FROM food_orders)
  UNION ALL SELECT 'menus.restaurant_id', id, restaurant_id, restaurant_id IN (SELECT id FROM restaurants)
    FROM (SELECT DISTINCT ON (id) * FROM menus)
  UNION ALL SELECT 'reservations.restaurant_id', id, restaurant_id, restaurant_id IN (SELECT id FROM restaurants)
    FROM (SELECT DISTINCT ON (id) * FROM reservations)
  UNION ALL SELECT 'food_orders.restaurant_id', id, restaurant_id, restaurant_id IN (SELECT id FROM restaurants)
    FROM (SELECT DISTINCT ON (id) * FROM food_orders))
SELECT link, count(*) FILTER (WHERE fk IS NOT NULL) AS children,
       count(*) FILTER (WHERE fk IS NOT NULL AND NOT found) AS orphans,
       count(*) FILTER (WHERE fk IS NULL) AS null_keys
FROM links GROUP BY link
"""
