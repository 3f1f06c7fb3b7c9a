"""Cache jobs against SQL statements, and the expiry boundary on made-up entries."""

import datetime as dt

import pytest

from comanda.operators import cache as ops
from comanda.plans import cache
from tests.compare import assert_same_rows
from tests.conftest import duck_views, sf_dir

CASES = [
    (cache.profile_cache_export, cache.PROFILE_CACHE_EXPORT_SQL),
    (cache.cache_lookup_unexpired, cache.CACHE_LOOKUP_UNEXPIRED_SQL),
    (cache.cache_hit_rate, cache.CACHE_HIT_RATE_SQL),
    (cache.invalidate_cache_entries, cache.INVALIDATE_CACHE_ENTRIES_SQL),
    (cache.compact_cache_entries, cache.COMPACT_CACHE_ENTRIES_SQL),
    (cache.outdated_profile_reads, cache.OUTDATED_PROFILE_READS_SQL),
    (cache.stale_cache_entries, cache.STALE_CACHE_ENTRIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    root = sf_dir(folder)
    assert_same_rows(job(spark, root), duck_views(root), sql)


def test_user_key_is_sha256_of_prefixed_id(spark):
    from pyspark.sql import functions as F
    from comanda.functions.keys import user_cache_key
    key = spark.range(1).select(user_cache_key(F.lit("u1"))).first()[0]
    assert key == "0cd4c5b0301d9ec716a335c43429e0a2259794c8dc36a8f71bc55d34fc476a49"


def test_expiry_boundary_and_deletion(spark):
    t0 = dt.datetime(2025, 3, 1, 12, 0, 0)
    key_u1 = spark.range(1).selectExpr("sha2('usuario:u1', 256)").first()[0]
    key_u2 = spark.range(1).selectExpr("sha2('usuario:u2', 256)").first()[0]
    entries = spark.createDataFrame(
        [(key_u1, '{"_id":"u1"}', t0, 3600, 1), (key_u2, '{"_id":"u2"}', t0, 3600, 2),
         (key_u2, None, t0 + dt.timedelta(seconds=10), 3600, 3)],
        "key string, value string, written_at timestamp, ttl_seconds bigint, seq bigint")
    reqs = spark.createDataFrame(
        [("a", "u1", t0 + dt.timedelta(seconds=3599)), ("b", "u1", t0 + dt.timedelta(seconds=3600)),
         ("c", "u2", t0 + dt.timedelta(seconds=20)), ("d", "u1", t0 - dt.timedelta(seconds=1))],
        "request_id string, actor_id string, request_ts timestamp")
    users = spark.createDataFrame([("u1",), ("u2",)], "id string")
    got = {r.request_id: (r.source, r.found) for r in ops.lookup_unexpired(reqs, entries, users).collect()}
    assert got == {"a": ("cache", True), "b": ("table", True), "c": ("table", True), "d": ("table", True)}


def test_outdated_reads_at_equal_times(spark):
    """Made-up reads and changes of one account, some at the very time of an entry or of each other."""
    at = lambda seconds: dt.datetime(2025, 3, 1, 12) + dt.timedelta(seconds=seconds)
    key = spark.range(1).selectExpr("sha2('usuario:u1', 256)").first()[0]
    entries = spark.createDataFrame([(key, "{}", at(0), 3600, 1), (key, "{}", at(100), 3600, 2)],
                                    "key string, value string, written_at timestamp, ttl_seconds bigint, seq bigint")
    reads = spark.createDataFrame([("a", "u1", at(50)), ("b", "u1", at(100)), ("c", "u1", at(200)), ("d", None, at(200))],
                                  "request_id string, actor_id string, request_ts timestamp")
    changes = spark.createDataFrame([(key, at(s)) for s in (40, 50, 60, 100, 150, 150, 300)], "key string, changed_at timestamp")
    got = sorted((r.changed_at, r.outdated_reads, r.last_read) for r in ops.outdated_reads(changes, reads, entries).collect())
    assert got == [(at(40), 1, at(50)), (at(50), 1, at(50)), (at(60), 0, None), (at(100), 0, None),
                   (at(150), 1, at(200)), (at(150), 1, at(200)), (at(300), 0, None)]
