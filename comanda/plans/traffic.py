"""Jobs over the raw request log: de-duplication, lateness and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comanda.operators import requests as ops
from comanda.session import run_dir
from comanda.sources.store import write_parquet
from comanda.sources.tables import read_requests, read_table

DEDUPED_COLUMNS = ("request_id", "seq", "received_at", "request_ts", "route", "actor_id", "actor_role",
                   "deliveries", "lag_seconds")


def dedupe_request_log(spark: SparkSession, root: str) -> DataFrame:
    """Write the request log with each request once; return its summary columns."""
    out = run_dir(spark, "dedupe_request_log")
    path = write_parquet(ops.dedupe(read_table(spark, root, "api_requests")), f"{out}/requests")
    return spark.read.parquet(path).select(*DEDUPED_COLUMNS)


DEDUPE_REQUEST_LOG_SQL = """
SELECT request_id, any_value(seq) AS seq, any_value(received_at) AS received_at, any_value(request_ts) AS request_ts,
       any_value(route) AS route, any_value(actor_id) AS actor_id, any_value(actor_role) AS actor_role,
       count(*) AS deliveries,
       (epoch_us(any_value(received_at)) - epoch_us(any_value(request_ts))) / 1e6 AS lag_seconds
FROM api_requests GROUP BY request_id
"""


def late_request_report(spark: SparkSession, root: str) -> DataFrame:
    """Per route and arrival day, requests that arrived over ten minutes late."""
    return ops.late_report(read_requests(spark, root))


LATE_REQUEST_REPORT_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) *, (epoch_us(received_at) - epoch_us(request_ts)) / 1e6 AS lag
           FROM api_requests)
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, route, count(*) AS requests,
       count(*) FILTER (WHERE lag > 600) AS late, max(lag) AS max_lag_seconds
FROM r GROUP BY ALL
"""


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each signed-in user's requests grouped into 30-minute-gap sessions."""
    return ops.sessions(read_requests(spark, root))


USER_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE actor_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(request_ts) OVER w IS NULL
                       OR epoch_us(request_ts) - epoch_us(lag(request_ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS s
      FROM r WINDOW w AS (PARTITION BY actor_id ORDER BY request_ts)),
n AS (SELECT *, sum(s) OVER (PARTITION BY actor_id ORDER BY request_ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT actor_id, min(request_ts) AS session_start, max(request_ts) AS session_end, count(*) AS requests,
       count(DISTINCT route) AS routes
FROM n GROUP BY actor_id, sid
"""
