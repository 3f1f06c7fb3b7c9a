"""Jobs that apply write requests: each writes next tables and outcomes.

A job reads the stored tables and the requests of one route, applies them
in ``seq`` order as one set-at-a-time batch, writes every changed table and
the outcome table under a fresh run folder, and returns the stored outcomes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, functions as F

from comanda.operators import generate, mutations, quality
from comanda.operators.mutations import Mutation
from comanda.operators.replay import replay
from comanda.session import run_dir, table_path
from comanda.sources.schemas import ENTITY_TABLES
from comanda.sources.store import (Part, commit_log, commit_parts, commit_tables, stored_part, write_and_read,
                                   write_parquet, write_part)
from comanda.sources.tables import read_requests, read_table

# Each write route, the operator applying it and the tables it reads.
ROUTES = {
    "register_users": ("POST /auth/register", ("app_users",)),
    "update_users": ("PUT /auth/update", ("app_users",)),
    "delete_users": ("DELETE /auth/delete/:id", ("app_users", "reservations", "food_orders", "restaurants")),
    "create_restaurants": ("POST /restaurants", ("restaurants", "app_users")),
    "update_restaurants": ("PUT /restaurants/:id", ("restaurants",)),
    "delete_restaurants": ("DELETE /restaurants/:id", ("restaurants", "menus", "reservations", "food_orders")),
    "create_menu_items": ("POST /menus", ("menus", "restaurants")),
    "update_menu_items": ("PUT /menus/:id", ("menus",)),
    "delete_menu_items": ("DELETE /menus/:id", ("menus",)),
    "create_reservations": ("POST /reservations", ("reservations", "restaurants", "app_users")),
    "cancel_reservations": ("DELETE /reservations/:id", ("reservations",)),
    "create_orders": ("POST /orders", ("food_orders", "restaurants", "app_users")),
    "cancel_orders": ("DELETE /orders/:id", ("food_orders",)),
}


def apply_operator(name: str, tables: dict[str, DataFrame], requests: DataFrame) -> Mutation:
    """Apply the requests of operator ``name`` to ``tables`` (not stored)."""
    route, needs = ROUTES[name]
    return getattr(mutations, name)(*[tables[t] for t in needs], requests.filter(F.col("route") == route).distinct())


def _store(spark: SparkSession, job: str, root: str, m: Mutation) -> DataFrame:
    """Write what a batch changed, commit the next tables, and return the stored outcomes.

    A table that only grew is the stored one and its new rows; nothing is copied.
    """
    out = run_dir(spark, job)
    outcomes = write_and_read(spark, m.outcomes, f"{out}/outcomes")
    for name, df in m.extras.items():
        write_parquet(df, f"{out}/{name}")
    parts = {t: [stored_part(spark, table_path(root, t)), write_part(m.added[t], f"{out}/{t}")] if t in m.added
             else [write_part(df, f"{out}/{t}")] for t, df in m.tables.items()}
    commit_parts(spark, f"{out}/tables", parts)
    return outcomes


def _job(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        route, needs = ROUTES[name]
        tables = {t: read_table(spark, root, t) for t in needs}
        return _store(spark, name, root, apply_operator(name, tables, read_requests(spark, root, route)))
    job.__name__ = name
    job.__qualname__ = name
    job.__doc__ = f"Apply every ``{ROUTES[name][0]}`` request; write next tables and outcomes."
    return job


register_users = _job("register_users")
update_users = _job("update_users")
delete_users = _job("delete_users")
create_restaurants = _job("create_restaurants")
update_restaurants = _job("update_restaurants")
delete_restaurants = _job("delete_restaurants")
create_menu_items = _job("create_menu_items")
update_menu_items = _job("update_menu_items")
delete_menu_items = _job("delete_menu_items")
create_reservations = _job("create_reservations")
cancel_reservations = _job("cancel_reservations")
create_orders = _job("create_orders")
cancel_orders = _job("cancel_orders")


def _uuid_sql(kind: str) -> str:
    h = f"sha256('{kind}' || chr(1) || request_id)"
    return (f"substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' || "
            f"substr({h}, 17, 4) || '-' || substr({h}, 21, 12)")


def _reqs_sql(route: str) -> str:
    return f"(SELECT DISTINCT ON (request_id) * FROM api_requests WHERE route = '{route}')"


REGISTER_USERS_SQL = f"""
WITH r AS (SELECT *, email IN (SELECT email FROM app_users WHERE email IS NOT NULL) AS stored,
             coalesce(name IS NOT NULL AND email IS NOT NULL AND password IS NOT NULL AND length(name) <= 255
                      AND length(email) <= 255 AND role IN ('client', 'admin'), false) AS valid
           FROM {_reqs_sql('POST /auth/register')}),
s AS (SELECT r.*, CASE WHEN coalesce(stored, false) OR EXISTS (
                     SELECT 1 FROM r e WHERE e.email = r.email AND e.seq < r.seq AND e.valid
                       AND NOT coalesce(e.stored, false)) THEN 400
                  WHEN NOT valid THEN 500 ELSE 201 END AS status_code FROM r)
SELECT request_id, status_code, CASE WHEN status_code = 201 THEN {_uuid_sql('app_users')} END AS entity_id FROM s
"""

UPDATE_USERS_SQL = f"""
WITH r AS (SELECT * FROM {_reqs_sql('PUT /auth/update')}),
c AS (SELECT r.*, actor_id IN (SELECT id FROM app_users) AS known,
        (coalesce(name, '') <> '' AND length(name) > 255) OR (coalesce(email, '') <> '' AND length(email) > 255)
          AS too_long,
        coalesce(email, '') <> '' AS sets_email,
        EXISTS (SELECT 1 FROM app_users u WHERE u.email = r.email AND u.id IS DISTINCT FROM r.actor_id) AS held
      FROM r),
first_takers AS (SELECT email, min(seq) AS seq, min_by(actor_id, seq) AS actor_id FROM c
                 WHERE actor_id IS NOT NULL AND coalesce(known, false) AND NOT coalesce(too_long, false) AND sets_email AND NOT held GROUP BY email),
s AS (SELECT c.*, CASE WHEN actor_id IS NULL THEN 401 WHEN NOT coalesce(known, false) THEN 404
        WHEN too_long OR (sets_email AND (held OR EXISTS (
          SELECT 1 FROM first_takers e WHERE e.email = c.email AND e.seq < c.seq AND e.actor_id <> c.actor_id))) THEN 500
        ELSE 200 END AS status_code FROM c)
SELECT request_id, status_code, CASE WHEN status_code = 200 THEN actor_id END AS entity_id FROM s
"""

DELETE_USERS_SQL = f"""
WITH r AS (SELECT *, path_id IN (SELECT id FROM app_users) AS known FROM {_reqs_sql('DELETE /auth/delete/:id')}),
s AS (SELECT r.*, CASE WHEN actor_id IS NULL THEN 401 WHEN actor_role IS DISTINCT FROM 'admin' THEN 403
        WHEN NOT coalesce(known, false) OR EXISTS (SELECT 1 FROM r e WHERE e.path_id = r.path_id AND e.seq < r.seq
          AND e.actor_id IS NOT NULL AND e.actor_role = 'admin') THEN 404 ELSE 200 END AS status_code FROM r)
SELECT request_id, status_code, CASE WHEN status_code = 200 THEN path_id END AS entity_id FROM s
"""

CREATE_RESTAURANTS_SQL = f"""
WITH r AS (SELECT * FROM {_reqs_sql('POST /restaurants')}),
s AS (SELECT r.*, CASE WHEN actor_id IS NULL THEN 401 WHEN actor_role IS DISTINCT FROM 'admin' THEN 403
        WHEN name IS NULL OR address IS NULL OR length(name) > 100
             OR actor_id NOT IN (SELECT id FROM app_users) THEN 500 ELSE 201 END AS status_code FROM r)
SELECT request_id, status_code, CASE WHEN status_code = 201 THEN {_uuid_sql('restaurants')} END AS entity_id FROM s
"""

UPDATE_RESTAURANTS_SQL = f"""
WITH r AS (SELECT * FROM {_reqs_sql('PUT /restaurants/:id')}),
s AS (SELECT r.*, CASE WHEN actor_id IS NULL THEN 401 WHEN x.id IS NULL THEN 404
        WHEN NOT (coalesce(actor_role = 'admin', false) OR coalesce(actor_id = x.owner_id, false)) THEN 403
        WHEN coalesce(r.name, '') <> '' AND length(r.name) > 100 THEN 500 ELSE 200 END AS status_code
      FROM r LEFT JOIN restaurants x ON x.id = r.path_id)
SELECT request_id, status_code, CASE WHEN status_code = 200 THEN path_id END AS entity_id FROM s
"""

DELETE_RESTAURANTS_SQL = f"""
WITH r AS (SELECT r.*, x.id IS NOT NULL AS known,
             coalesce(actor_role = 'admin', false) OR coalesce(actor_id = x.owner_id, false) AS allowed
           FROM {_reqs_sql('DELETE /restaurants/:id')} r LEFT JOIN restaurants x ON x.id = r.path_id),
s AS (SELECT r.*, CASE WHEN actor_id IS NULL THEN 401
        WHEN NOT known OR EXISTS (SELECT 1 FROM r e WHERE e.path_id = r.path_id AND e.seq < r.seq
          AND e.actor_id IS NOT NULL AND e.allowed) THEN 404
        WHEN NOT allowed THEN 403 ELSE 200 END AS status_code FROM r)
SELECT request_id, status_code, CASE WHEN status_code = 200 THEN path_id END AS entity_id FROM s
"""

CREATE_MENU_ITEMS_SQL = f"""
WITH r AS (SELECT *, CASE WHEN regexp_full_match(price, '-?[0-9]+(\\.[0-9]+)?')
                           AND abs(round(TRY_CAST(price AS DECIMAL(38,18)), 2)) < 100000000
                          THEN CAST(round(TRY_CAST(price AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS p
           FROM {_reqs_sql('POST /menus')}),
s AS (SELECT r.*, CASE WHEN actor_id IS NULL THEN 401 WHEN actor_role IS DISTINCT FROM 'admin' THEN 403
        WHEN restaurant_id IS NULL OR restaurant_id NOT IN (SELECT id FROM restaurants) THEN 404
        WHEN name IS NULL OR length(name) > 100 OR p IS NULL THEN 500 ELSE 201 END AS status_code FROM r)
SELECT request_id, status_code, CASE WHEN status_code = 201 THEN {_uuid_sql('menus')} END AS entity_id,
       CASE WHEN status_code = 201 THEN p END AS price FROM s
"""

UPDATE_MENU_ITEMS_SQL = f"""
WITH r AS (SELECT *, CASE WHEN regexp_full_match(price, '-?[0-9]+(\\.[0-9]+)?')
                           AND abs(round(TRY_CAST(price AS DECIMAL(38,18)), 2)) < 100000000
                          THEN round(TRY_CAST(price AS DECIMAL(38,18)), 2) END AS p
           FROM {_reqs_sql('PUT /menus/:id')}),
s AS (SELECT r.*, CASE WHEN actor_id IS NULL THEN 401 WHEN path_id NOT IN (SELECT id FROM menus)
          OR path_id IS NULL THEN 404
        WHEN actor_role IS DISTINCT FROM 'admin' THEN 403
        WHEN (coalesce(name, '') <> '' AND length(name) > 100) OR (coalesce(price, '') <> '' AND p IS NULL) THEN 500
        ELSE 200 END AS status_code FROM r)
SELECT request_id, status_code, CASE WHEN status_code = 200 THEN path_id END AS entity_id FROM s
"""

DELETE_MENU_ITEMS_SQL = f"""
WITH r AS (SELECT *, path_id IN (SELECT id FROM menus) AS known FROM {_reqs_sql('DELETE /menus/:id')}),
s AS (SELECT r.*, CASE WHEN actor_id IS NULL THEN 401
        WHEN NOT coalesce(known, false) OR EXISTS (SELECT 1 FROM r e WHERE e.path_id = r.path_id AND e.seq < r.seq
          AND e.actor_id IS NOT NULL AND e.actor_role = 'admin') THEN 404
        WHEN actor_role IS DISTINCT FROM 'admin' THEN 403 ELSE 200 END AS status_code FROM r)
SELECT request_id, status_code, CASE WHEN status_code = 200 THEN path_id END AS entity_id FROM s
"""

CREATE_RESERVATIONS_SQL = f"""
WITH r AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]{{1,9}})?)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?)?')
                          THEN date_trunc('millisecond', TRY_CAST(date AS TIMESTAMPTZ)) END AS d,
             CASE WHEN regexp_full_match(guests, '-?[0-9]+') THEN TRY_CAST(guests AS INTEGER) END AS g
           FROM {_reqs_sql('POST /reservations')}),
s AS (SELECT r.*, CASE WHEN actor_id IS NULL THEN 401
        WHEN restaurant_id IS NULL OR restaurant_id NOT IN (SELECT id FROM restaurants) THEN 404
        WHEN actor_id NOT IN (SELECT id FROM app_users) OR d IS NULL OR g IS NULL THEN 500
        ELSE 201 END AS status_code FROM r)
SELECT request_id, status_code, CASE WHEN status_code = 201 THEN {_uuid_sql('reservations')} END AS entity_id,
       CASE WHEN status_code = 201 THEN d END AS date, CASE WHEN status_code = 201 THEN g END AS guests FROM s
"""

CANCEL_RESERVATIONS_SQL = f"""
WITH r AS (SELECT *, path_id IN (SELECT id FROM reservations) AS known FROM {_reqs_sql('DELETE /reservations/:id')}),
s AS (SELECT r.*, CASE WHEN actor_id IS NULL THEN 401
        WHEN NOT coalesce(known, false) OR EXISTS (SELECT 1 FROM r e WHERE e.path_id = r.path_id AND e.seq < r.seq
          AND e.actor_id IS NOT NULL) THEN 404 ELSE 200 END AS status_code FROM r)
SELECT request_id, status_code, CASE WHEN status_code = 200 THEN path_id END AS entity_id FROM s
"""

CREATE_ORDERS_SQL = f"""
WITH r AS (SELECT * FROM {_reqs_sql('POST /orders')}),
s AS (SELECT r.*, CASE WHEN actor_id IS NULL THEN 401
        WHEN restaurant_id IS NULL OR restaurant_id NOT IN (SELECT id FROM restaurants) THEN 404
        WHEN actor_id NOT IN (SELECT id FROM app_users) THEN 500 ELSE 201 END AS status_code FROM r)
SELECT request_id, status_code, CASE WHEN status_code = 201 THEN {_uuid_sql('food_orders')} END AS entity_id FROM s
"""

CANCEL_ORDERS_SQL = f"""
WITH o AS (SELECT DISTINCT ON (id) id, user_id FROM food_orders),
r AS (SELECT r.*, o.id IS NOT NULL AS known, coalesce(r.actor_id = o.user_id, false) AS owner
      FROM {_reqs_sql('DELETE /orders/:id')} r LEFT JOIN o ON o.id = r.path_id),
s AS (SELECT r.*, CASE WHEN actor_id IS NULL THEN 401
        WHEN NOT known OR EXISTS (SELECT 1 FROM r e WHERE e.path_id = r.path_id AND e.seq < r.seq
          AND e.actor_id IS NOT NULL AND e.owner) THEN 404
        WHEN NOT owner THEN 403 ELSE 200 END AS status_code FROM r)
SELECT request_id, status_code, CASE WHEN status_code = 200 THEN path_id END AS entity_id FROM s
"""


def cascade_delete_preview(spark: SparkSession, root: str) -> DataFrame:
    """Rows that would go with each requested restaurant or account deletion."""
    reqs = read_requests(spark, root, "DELETE /restaurants/:id", "DELETE /auth/delete/:id")
    return mutations.cascade_delete_preview(reqs, *[read_table(spark, root, t) for t in
                                                    ("restaurants", "app_users", "menus", "reservations",
                                                     "food_orders")])


CASCADE_DELETE_PREVIEW_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests
           WHERE route IN ('DELETE /restaurants/:id', 'DELETE /auth/delete/:id'))
SELECT request_id, path_id AS target_id,
       (SELECT count(DISTINCT id) FROM menus m WHERE m.restaurant_id = r.path_id) AS menus,
       (SELECT count(DISTINCT id) FROM reservations v WHERE v.restaurant_id = r.path_id) AS reservations,
       (SELECT count(DISTINCT id) FROM food_orders o WHERE o.restaurant_id = r.path_id) AS orders,
       0 AS owned_restaurants
FROM r WHERE route = 'DELETE /restaurants/:id' AND path_id IN (SELECT id FROM restaurants)
UNION ALL
SELECT request_id, path_id,
       0,
       (SELECT count(DISTINCT id) FROM reservations v WHERE v.user_id = r.path_id),
       (SELECT count(DISTINCT id) FROM food_orders o WHERE o.user_id = r.path_id),
       (SELECT count(DISTINCT id) FROM restaurants x WHERE x.owner_id = r.path_id)
FROM r WHERE route = 'DELETE /auth/delete/:id' AND path_id IN (SELECT id FROM app_users)
"""


# --------------------------------------------------------------------------- generators

def generate_users(spark: SparkSession, root: str) -> DataFrame:
    """Answer each account-generation request with 15 admins and 45 clients."""
    outcomes, new = generate.generate_users(read_requests(spark, root, "POST /auth/generate"))
    return _store(spark, "generate_users", root, Mutation(outcomes, {"app_users": new}, {"app_users": new}))


GENERATE_USERS_SQL = """
SELECT DISTINCT ON (request_id) request_id, 201 AS status_code, 15 AS admins, 45 AS clients, true AS emails_lower
FROM api_requests WHERE route = 'POST /auth/generate'
"""


def generate_restaurants(spark: SparkSession, root: str) -> DataFrame:
    """Answer each restaurant-generation request with 20 venues for the admin."""
    outcomes, new = generate.generate_restaurants(read_requests(spark, root, "POST /restaurants/generate"))
    return _store(spark, "generate_restaurants", root, Mutation(outcomes, {"restaurants": new}, {"restaurants": new}))


GENERATE_RESTAURANTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE route = 'POST /restaurants/generate')
SELECT request_id,
       CASE WHEN actor_id IS NULL THEN 401 WHEN actor_role IS DISTINCT FROM 'admin' THEN 403 ELSE 201 END
         AS status_code,
       CASE WHEN actor_id IS NOT NULL AND actor_role = 'admin' THEN 20 ELSE 0 END AS created
FROM r
"""


def generate_menu_items(spark: SparkSession, root: str) -> DataFrame:
    """Answer each dish-generation request with 20 dishes priced 5 to 50."""
    restaurants = read_table(spark, root, "restaurants")
    outcomes, new = generate.generate_menu_items(read_requests(spark, root, "POST /menus/generate"), restaurants)
    return _store(spark, "generate_menu_items", root, Mutation(outcomes, {"menus": new}, {"menus": new}))


def reload_tables(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Replace the five entity tables of the table set at ``store`` at once with the rows found at ``root``.

    Readers of the set see its old tables until all five are written, and then only the new
    ones. Without ``store``, the set is a new one in a run folder.
    """
    tables = {t: read_table(spark, root, t) for t in ENTITY_TABLES}
    store = store or run_dir(spark, "reload_tables")
    version, _ = commit_tables(spark, store, tables)
    return commit_log(spark, store, version).select("table_name", "rows_written")


RELOAD_TABLES_SQL = """
SELECT 'app_users' AS table_name, count(*) AS rows_written FROM app_users
UNION ALL SELECT 'restaurants', count(*) FROM restaurants
UNION ALL SELECT 'menus', count(*) FROM menus
UNION ALL SELECT 'reservations', count(*) FROM reservations
UNION ALL SELECT 'food_orders', count(*) FROM food_orders
"""


def seed_synthetic_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Generate a linked data set as large as the stored one and commit it.

    The scale is the number of 30-venue units needed to cover the stored
    restaurants. Returns rows written and orphans found per table.
    """
    n_restaurants = read_table(spark, root, "restaurants").count()
    scale = max(1, math.ceil(n_restaurants / generate.UNIT["restaurants"]))
    tables = generate.generate_dataset(spark, scale)
    store = run_dir(spark, "seed_synthetic_dataset")
    version, _ = commit_tables(spark, store, tables)
    written = {t: spark.read.parquet(f"{store}/v/{version}/{t}") for t in tables}
    orphans = quality.orphan_report(written).groupBy().agg(F.sum("orphans").alias("orphans")).first()[0]
    return commit_log(spark, store, version).select(
        "table_name", "rows_written", F.lit(scale).alias("scale"), F.lit(int(orphans)).cast("bigint").alias("orphans"))


def stored_tables(spark: SparkSession, root: str) -> dict[str, list[Part]]:
    """The five entity tables in a folder, as parts of a table set."""
    return {t: [stored_part(spark, table_path(root, t))] for t in ENTITY_TABLES}


def apply_request_log(spark: SparkSession, root: str) -> DataFrame:
    """Apply the whole request log to the five tables, as if its requests came one at a time.

    Every write request gets one outcome. The next tables are committed together as one version.
    """
    tables = {t: read_table(spark, root, t) for t in ENTITY_TABLES}
    store = run_dir(spark, "apply_request_log")
    done = replay(tables, read_table(spark, root, "api_requests"), f"{store}/work")
    commit_parts(spark, f"{store}/tables", done.next_parts(stored_tables(spark, root)))
    return spark.read.parquet(done.outcomes).select("request_id", "route", "status_code", "entity_id")
