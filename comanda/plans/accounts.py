"""Jobs over accounts and request access: login, profiles, rules, path targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comanda.operators import access, quality, reads
from comanda.sources.schemas import ENTITY_TABLES
from comanda.sources.tables import read_requests, read_table


def login_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The data half of login: each login email to the stored account."""
    reqs = read_requests(spark, root, "POST /auth/login")
    return reads.login_lookup(reqs, read_table(spark, root, "app_users"))


LOGIN_LOOKUP_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE route = 'POST /auth/login'),
w AS (SELECT email, arg_min(id, (created_at, id)) AS user_id, arg_min(role, (created_at, id)) AS role
      FROM app_users WHERE email IS NOT NULL GROUP BY email)
SELECT r.request_id, CASE WHEN w.user_id IS NULL THEN 404 ELSE 200 END AS status_code, w.user_id, w.role
FROM r LEFT JOIN w ON w.email = r.email
"""


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each profile request answered with the actor's row, password left out."""
    reqs = read_requests(spark, root, "GET /auth/me")
    return reads.user_profiles(reqs, read_table(spark, root, "app_users"))


USER_PROFILES_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE route = 'GET /auth/me')
SELECT r.request_id,
       CASE WHEN r.actor_id IS NULL THEN 401 WHEN u.id IS NULL THEN 404 ELSE 200 END AS status_code,
       u.id, u.name, u.email, u.role, u.created_at, u.updated_at
FROM r LEFT JOIN app_users u ON u.id = r.actor_id
"""


def duplicate_emails(spark: SparkSession, root: str) -> DataFrame:
    """Emails held by several accounts after trimming and lower-casing."""
    return quality.duplicate_emails(read_table(spark, root, "app_users")) \
        .select("email_norm", "accounts", "exact_groups", "exact_conflict", "ids")


DUPLICATE_EMAILS_SQL = r"""
WITH u AS (SELECT id, email, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_norm
           FROM app_users WHERE email IS NOT NULL),
raw AS (SELECT email_norm, email, count(*) AS n FROM u GROUP BY ALL)
SELECT u.email_norm, count(*) AS accounts, count(DISTINCT u.email) AS exact_groups,
       (SELECT max(n) > 1 FROM raw WHERE raw.email_norm = u.email_norm) AS exact_conflict,
       list_sort(list(u.id)) AS ids
FROM u GROUP BY u.email_norm HAVING count(*) >= 2
"""


def access_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Sign-in and admin-role decision for every request."""
    return access.access_decisions(read_requests(spark, root))


ACCESS_DECISIONS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests)
SELECT request_id, route,
  CASE WHEN route IN ('POST /auth/register', 'POST /auth/login', 'POST /auth/generate', 'GET /restaurants',
                      'GET /menus/:restaurantId') OR regexp_matches(route, '^[A-Z]+ /search(/|$)') THEN 'allow'
       WHEN actor_id IS NULL THEN 'deny_401'
       WHEN route IN ('DELETE /auth/delete/:id', 'POST /restaurants', 'POST /menus', 'PUT /menus/:id',
                      'DELETE /menus/:id', 'POST /menus/generate', 'POST /restaurants/generate')
            AND actor_role IS DISTINCT FROM 'admin' THEN 'deny_403'
       ELSE 'allow' END AS decision
FROM r
"""


def owner_access_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Owner rules for restaurant changes and order cancellations."""
    return access.owner_access_decisions(read_requests(spark, root), read_table(spark, root, "restaurants"),
                                         read_table(spark, root, "food_orders"))


OWNER_ACCESS_DECISIONS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests
           WHERE route IN ('PUT /restaurants/:id', 'DELETE /restaurants/:id', 'DELETE /orders/:id')
             AND actor_id IS NOT NULL),
x AS (SELECT DISTINCT ON (id) id, owner_id FROM restaurants),
o AS (SELECT DISTINCT ON (id) id, user_id FROM food_orders)
SELECT r.request_id, r.route,
  CASE WHEN r.route = 'DELETE /orders/:id' THEN
         CASE WHEN o.id IS NULL THEN 'missing' WHEN o.user_id = r.actor_id THEN 'allow' ELSE 'deny_403' END
       ELSE
         CASE WHEN x.id IS NULL THEN 'missing'
              WHEN r.actor_role = 'admin' OR x.owner_id = r.actor_id THEN 'allow' ELSE 'deny_403' END
  END AS decision
FROM r LEFT JOIN x ON x.id = r.path_id LEFT JOIN o ON o.id = r.path_id
"""


def resolve_path_targets(spark: SparkSession, root: str) -> DataFrame:
    """Whether the row named in each request's path exists."""
    tables = {t: read_table(spark, root, t) for t in ENTITY_TABLES}
    return reads.resolve_path_targets(read_requests(spark, root), tables)


RESOLVE_PATH_TARGETS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, route, path_id,
             CASE route WHEN 'DELETE /auth/delete/:id' THEN 'app_users'
                        WHEN 'PUT /restaurants/:id' THEN 'restaurants'
                        WHEN 'DELETE /restaurants/:id' THEN 'restaurants'
                        WHEN 'PUT /menus/:id' THEN 'menus'
                        WHEN 'DELETE /menus/:id' THEN 'menus'
                        WHEN 'DELETE /reservations/:id' THEN 'reservations'
                        WHEN 'DELETE /orders/:id' THEN 'food_orders' END AS target_table
           FROM api_requests),
ids AS (SELECT 'app_users' AS t, id FROM app_users UNION SELECT 'restaurants', id FROM restaurants
        UNION SELECT 'menus', id FROM menus UNION SELECT 'reservations', id FROM reservations
        UNION SELECT 'food_orders', id FROM food_orders)
SELECT r.request_id, r.target_table, r.path_id,
       EXISTS (SELECT 1 FROM ids WHERE ids.t = r.target_table AND ids.id = r.path_id) AS found,
       CASE WHEN EXISTS (SELECT 1 FROM ids WHERE ids.t = r.target_table AND ids.id = r.path_id)
            THEN 200 ELSE 404 END AS status_code
FROM r WHERE r.target_table IS NOT NULL
"""
