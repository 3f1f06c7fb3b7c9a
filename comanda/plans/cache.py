"""Profile-cache jobs over the cache entry log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from comanda.functions.keys import user_cache_key
from comanda.operators import cache, mutations
from comanda.plans.changes import DELETE_USERS_SQL, ROUTES, UPDATE_USERS_SQL, apply_operator
from comanda.session import run_dir, table_path
from comanda.sources.schemas import ENTITY_TABLES
from comanda.sources.store import commit_parts, stored_part, write_and_read, write_part
from comanda.sources.tables import read_requests, read_table
from comanda.streaming import jobs as streams

PROFILE_ROUTE = "GET /auth/me"
ACCOUNT_CHANGES = ("update_users", "delete_users")


def _scalar(df: DataFrame) -> Column:
    """A one-value DataFrame used as a scalar subquery inside another plan."""
    return df.scalar()


def default_now(users: DataFrame) -> Column:
    """The export time used when none is given: the latest account change."""
    return _scalar(users.agg(F.max("updated_at")))


def default_at(entries: DataFrame) -> Column:
    """The time a log is read at when none is given: its latest write."""
    return _scalar(entries.agg(F.max("written_at")))


def _append_entries(spark: SparkSession, root: str, new: DataFrame, job: str) -> DataFrame:
    """Append ``new`` to the log with fresh seq numbers and return it; the stored entries aren't copied."""
    out = run_dir(spark, job)
    stored_new = write_and_read(spark, new, f"{out}/new_entries")
    start = read_table(spark, root, "cache_entries").agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
    appended = cache.with_sequence(stored_new.select("key", "value", "written_at", "ttl_seconds"), int(start))
    commit_parts(spark, f"{out}/tables", {"cache_entries": [
        stored_part(spark, table_path(root, "cache_entries")), write_part(appended, f"{out}/cache_entries")]})
    return stored_new


def profile_cache_export(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Every account profile as a cache entry, appended to the entry log."""
    users = read_table(spark, root, "app_users")
    now_col = F.lit(now).cast("timestamp") if now is not None else default_now(users)
    new = cache.profile_entries(users, now_col)
    return _append_entries(spark, root, new, "profile_cache_export")


PROFILE_CACHE_EXPORT_SQL = """
SELECT sha256('usuario:' || id) AS key,
       CAST(json_object('_id', id, 'name', name, 'email', email, 'role', role) AS VARCHAR) AS value,
       (SELECT max(updated_at) FROM app_users) AS written_at, 3600 AS ttl_seconds
FROM app_users
"""


def cache_lookup_unexpired(spark: SparkSession, root: str) -> DataFrame:
    """Each profile request answered from a live cache entry or the table."""
    return cache.lookup_unexpired(read_requests(spark, root, PROFILE_ROUTE),
                                  read_table(spark, root, "cache_entries"), read_table(spark, root, "app_users"))


CACHE_LOOKUP_UNEXPIRED_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) request_id, actor_id, request_ts, sha256('usuario:' || actor_id) AS key
           FROM api_requests WHERE route = '{PROFILE_ROUTE}' AND actor_id IS NOT NULL),
g AS (SELECT r.*, e.value, e.written_at, e.ttl_seconds,
             row_number() OVER (PARTITION BY r.request_id ORDER BY e.written_at DESC, e.seq DESC) AS n
      FROM r LEFT JOIN cache_entries e ON e.key = r.key AND e.written_at <= r.request_ts),
d AS (SELECT *, coalesce(value IS NOT NULL
                         AND epoch_us(request_ts) < epoch_us(written_at) + ttl_seconds * 1000000, false) AS live
      FROM g WHERE n = 1)
SELECT request_id, key, CASE WHEN live THEN 'cache' ELSE 'table' END AS source,
       CASE WHEN live THEN value END AS value,
       live OR actor_id IN (SELECT id FROM app_users) AS found
FROM d
"""


def cache_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day, the share of profile requests a live entry could answer."""
    reqs = read_requests(spark, root, PROFILE_ROUTE).filter(F.col("actor_id").isNotNull())
    lookups = cache.lookup_unexpired(reqs, read_table(spark, root, "cache_entries"),
                                     read_table(spark, root, "app_users"))
    return cache.hit_rate(lookups, reqs)


CACHE_HIT_RATE_SQL = f"""
WITH l AS ({CACHE_LOOKUP_UNEXPIRED_SQL}),
r AS (SELECT DISTINCT ON (request_id) request_id, CAST(timezone('UTC', request_ts) AS DATE) AS day FROM api_requests)
SELECT day, count(*) AS requests, count(*) FILTER (WHERE source = 'cache') AS hits,
       count(*) FILTER (WHERE source = 'cache') / count(*) AS hit_rate
FROM l JOIN r USING (request_id) GROUP BY day
"""


def invalidate_cache_entries(spark: SparkSession, root: str) -> DataFrame:
    """Deletion entries for accounts changed or deleted by accepted requests.

    A deletion names the deleted account (not the acting admin).
    """
    done = _account_changes(spark, root, read_table(spark, root, "api_requests"))
    new = done[0].extras["cache_entries"].unionByName(done[1].extras["cache_entries"])
    return _append_entries(spark, root, new, "invalidate_cache_entries")


def _account_changes(spark: SparkSession, root: str, requests: DataFrame) -> list[mutations.Mutation]:
    """Changes and deletions of stored accounts by ``requests``."""
    tables = {t: read_table(spark, root, t) for t in ENTITY_TABLES}
    return [apply_operator(name, tables, requests) for name in ACCOUNT_CHANGES]


def outdated_profile_reads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """For each accepted account change, the profile reads that the cache still answered from before it.

    Requests and cache entries are read as streams, late ones included, and kept at ``out``. A call
    with the ``out`` of an earlier one reads only what is new and counts it with the rest.
    """
    out = out or run_dir(spark, "outdated_profile_reads")
    streams.start_ingest(spark, streams.log_glob(root), out)
    streams.start_cache_log(spark, table_path(root, "cache_entries") + "*", out)
    requests, entries = streams.ingested_requests(spark, out), streams.stored_cache_log(spark, out)
    # Both are used several times below, so the log is read once and the changes are decided once.
    folder = streams.attempt_dir(out, "outdated-reads")
    routes = [PROFILE_ROUTE, *(ROUTES[name][0] for name in ACCOUNT_CHANGES)]
    requests = write_and_read(spark, requests.filter(F.col("route").isin(routes)), f"{folder}/requests")
    made = [m.outcomes.filter("status_code = 200").select("request_id", F.col("entity_id").alias("user_id"))
            for m in _account_changes(spark, root, requests)]
    changes = made[0].unionByName(made[1]).join(requests.select("request_id", F.col("request_ts").alias("changed_at")), "request_id")
    changes = write_and_read(spark, changes.withColumn("key", user_cache_key("user_id")), f"{folder}/changes")
    return cache.outdated_reads(changes, requests.filter(F.col("route") == PROFILE_ROUTE), entries).drop("key")


INVALIDATE_CACHE_ENTRIES_SQL = f"""
WITH u AS ({UPDATE_USERS_SQL}), d AS ({DELETE_USERS_SQL}),
r AS (SELECT DISTINCT ON (request_id) request_id, request_ts FROM api_requests)
SELECT u.request_id, sha256('usuario:' || u.entity_id) AS key, CAST(NULL AS VARCHAR) AS value,
       r.request_ts AS written_at, 3600 AS ttl_seconds FROM u JOIN r USING (request_id) WHERE u.status_code = 200
UNION ALL
SELECT d.request_id, sha256('usuario:' || d.entity_id), NULL, r.request_ts, 3600
FROM d JOIN r USING (request_id) WHERE d.status_code = 200
"""


OUTDATED_PROFILE_READS_SQL = f"""
WITH c AS (SELECT request_id, key, written_at AS changed_at FROM ({INVALIDATE_CACHE_ENTRIES_SQL})),
o AS (SELECT request_id, entity_id AS user_id FROM ({UPDATE_USERS_SQL}) WHERE status_code = 200
      UNION ALL SELECT request_id, entity_id FROM ({DELETE_USERS_SQL}) WHERE status_code = 200),
r AS (SELECT DISTINCT ON (request_id) request_id, request_ts FROM api_requests),
l AS (SELECT l.key, r.request_ts, (SELECT max(e.written_at) FROM cache_entries e WHERE e.key = l.key AND e.written_at <= r.request_ts) AS written_at
      FROM ({CACHE_LOOKUP_UNEXPIRED_SQL}) l JOIN r USING (request_id) WHERE source = 'cache')
SELECT c.request_id, o.user_id, c.changed_at, count(l.key) AS outdated_reads, max(l.request_ts) AS last_read
FROM c JOIN o USING (request_id) LEFT JOIN l ON l.key = c.key AND l.written_at < c.changed_at AND l.request_ts >= c.changed_at
GROUP BY ALL
"""


def compact_cache_entries(spark: SparkSession, root: str, at=None) -> DataFrame:
    """The live entry of every key at ``at`` (default: the log's latest write)."""
    entries = read_table(spark, root, "cache_entries")
    at_col = F.lit(at).cast("timestamp") if at is not None else default_at(entries)
    out = run_dir(spark, "compact_cache_entries")
    return write_and_read(spark, cache.compact(entries, at_col), f"{out}/cache_entries")


_LIVE_SQL = """
WITH read_time AS (SELECT max(written_at) AS t FROM cache_entries),
g AS (SELECT e.*, row_number() OVER (PARTITION BY key ORDER BY written_at DESC, seq DESC) AS n
      FROM cache_entries e, read_time WHERE e.written_at <= read_time.t),
live AS (SELECT key, value, written_at, ttl_seconds, seq FROM g, read_time
         WHERE n = 1 AND value IS NOT NULL AND epoch_us(read_time.t) < epoch_us(written_at) + ttl_seconds * 1000000)"""

COMPACT_CACHE_ENTRIES_SQL = _LIVE_SQL + "\nSELECT * FROM live\n"


def stale_cache_entries(spark: SparkSession, root: str, at=None) -> DataFrame:
    """Live cached profiles that no longer match their account, or have none."""
    entries = read_table(spark, root, "cache_entries")
    at_col = F.lit(at).cast("timestamp") if at is not None else default_at(entries)
    return cache.stale_entries(entries, read_table(spark, root, "app_users"), at_col)


STALE_CACHE_ENTRIES_SQL = _LIVE_SQL + """,
j AS (SELECT live.key, u.id AS user_id, u.name, u.email, u.role, live.value
      FROM live LEFT JOIN app_users u ON sha256('usuario:' || u.id) = live.key)
SELECT key, user_id, CASE WHEN user_id IS NULL THEN 'no_account' ELSE 'changed' END AS reason FROM j
WHERE user_id IS NULL
   OR json_extract_string(value, '$.name') IS DISTINCT FROM name
   OR json_extract_string(value, '$.email') IS DISTINCT FROM email
   OR json_extract_string(value, '$.role') IS DISTINCT FROM role
"""
