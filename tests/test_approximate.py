"""Approximate and generated results against exact versions computed in the test."""

import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from comanda.operators import quality
from comanda.plans import bookings, changes
from comanda.sources.tables import read_table
from tests.conftest import sf_dir

def _reservations(root):
    return pd.read_parquet(os.path.join(root, "reservations.parquet")).drop_duplicates(subset=["id"])


def test_distinct_diners_within_stated_error(spark):
    root = sf_dir("sf0.1")
    exact = _reservations(root).groupby("restaurant_id").agg(d=("user_id", "nunique"), b=("id", "count"))
    got = bookings.approx_distinct_diners(spark, root).toPandas().set_index("restaurant_id")
    joined = exact.join(got, how="inner")
    assert len(joined) == len(exact) == len(got)
    assert (joined["b"] == joined["bookings"]).all()
    err = (joined["diners"] - joined["d"]).abs() / joined["d"]
    small = joined[joined["d"] <= 100]
    assert (small["diners"] == small["d"]).all()
    assert (err <= 0.15).all() and (err <= 0.05).mean() >= 0.95


def test_lead_time_quantiles_within_one_percent_rank(spark):
    root = sf_dir("sf0.01")
    r = _reservations(root)
    r["lead"] = (r["date"] - r["created_at"]).dt.total_seconds() / 3600.0
    got = bookings.booking_lead_time_quantiles(spark, root).toPandas().set_index("restaurant_id")
    for rid, g in r.groupby("restaurant_id"):
        vals = np.sort(g["lead"].to_numpy())
        n = len(vals)
        assert got.loc[rid, "n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = got.loc[rid, col]
            # Ranks of the returned value; leads are compared to a micro-hour.
            lo = int(np.sum(vals < v - 1e-6)) + 1
            hi = int(np.sum(vals <= v + 1e-6))
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (rid, q)


def test_large_groups_use_the_bounded_summary(spark):
    from comanda.operators import sketches
    n = 15000
    # Made-up bookings of one restaurant, lead times 0..n-1 hours.
    df = spark.range(n).select(F.col("id").cast("string").alias("id"), F.lit("r1").alias("restaurant_id"),
                               F.timestamp_seconds(F.col("id") * 3600).alias("date"),
                               F.timestamp_seconds(F.lit(0)).alias("created_at"))
    row = sketches.lead_time_quantiles(df).first()
    assert row.n == n
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert abs((v + 1) - math.ceil(q * n)) <= 0.01 * n


def test_generated_accounts_pass_the_account_rules(spark):
    root = sf_dir("sf0.01")
    out = changes.generate_users(spark, root)
    assert {(r.status_code, r.admins, r.clients, r.emails_lower) for r in out.collect()} == {(201, 15, 45, True)}
    from comanda.operators import generate
    from comanda.sources.tables import read_requests
    _, new = generate.generate_users(read_requests(spark, root, "POST /auth/generate"))
    stored = read_table(spark, root, "app_users")
    checked = quality.validate_users(stored.unionByName(new)).join(new.select("id"), "id", "left_semi")
    assert checked.count() == new.count() == 60 * out.count()
    assert checked.filter(~F.col("valid")).count() == 0


def test_generated_dishes_and_venues_follow_the_rules(spark):
    root = sf_dir("sf0.01")
    from comanda.operators import generate
    from comanda.sources.tables import read_requests
    restaurants = read_table(spark, root, "restaurants")
    outcomes, dishes = generate.generate_menu_items(read_requests(spark, root, "POST /menus/generate"), restaurants)
    ok = outcomes.filter("status_code = 201").count()
    assert dishes.count() == 20 * ok
    bounds = dishes.agg(F.min("price"), F.max("price"), F.max(F.length("name"))).first()
    if ok:
        assert bounds[0] >= 5 and bounds[1] <= 50 and bounds[2] <= 100
    _, venues = generate.generate_restaurants(read_requests(spark, root, "POST /restaurants/generate"))
    assert venues.filter(F.length("name") > 100).count() == 0


def test_seeded_dataset_is_linked(spark):
    from comanda.operators import generate
    tables = generate.generate_dataset(spark, scale=2, seed=7)
    counts = {t: df.count() for t, df in tables.items()}
    assert counts == {t: 2 * n for t, n in generate.UNIT.items()}
    assert quality.orphan_report(tables).agg(F.sum("orphans")).first()[0] == 0
    assert tables["reservations"].filter((F.col("guests") < 1) | (F.col("guests") > 10)).count() == 0
    again = generate.generate_dataset(spark, scale=2, seed=7)["menus"].repartition(3)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, tables["menus"].collect()))
