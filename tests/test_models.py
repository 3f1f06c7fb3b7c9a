"""Classifier accuracy on held-out products, global ranks, and the forecast shape."""

import os

from pyspark.sql import functions as F

from comanda.functions.ranking import global_rank
from comanda.operators import models
from comanda.plans import models as jobs
from comanda.session import run_dir
from tests.conftest import sf_dir


def test_global_rank_is_exact(spark):
    df = spark.range(1000).select(F.format_string("k%05d", (F.col("id") * 7919) % 1000).alias("id"))
    ranked = global_rank(df, "id", run_dir(spark, "rank-test"), partitions=7)
    got = {r.id: r["rank"] for r in ranked.collect()}
    assert sorted(got.values()) == list(range(1, 1001))
    assert all(got[f"k{i:05d}"] == i + 1 for i in range(1000))


def test_classifier_beats_twice_the_majority_share(spark):
    root = sf_dir("sf0.1")
    out = run_dir(spark, "classifier-test")
    products = spark.read.parquet(os.path.join(root, "products.parquet"))
    train, test = models.split_products(products, f"{out}/split")
    model = models.fit_category_model(train)
    m = models.held_out_accuracy(model, test, train)
    assert m["held_out"] > 0
    assert m["accuracy"] >= 2 * m["majority_share"], m


def test_classifier_job_labels_every_dish(spark):
    root = sf_dir("odd")
    pred = jobs.menu_category_classifier(spark, root)
    dishes = spark.read.parquet(os.path.join(root, "menus.parquet"))
    assert pred.count() == dishes.count()
    bad = pred.filter(F.col("predicted_category").isNull() | (F.col("confidence") < 0)
                      | (F.col("confidence") > 1)).count()
    assert bad == 0


def test_forecast_covers_future_days_only(spark):
    root = sf_dir("sf0.001")
    f = jobs.slot_demand_forecast(spark, root)
    last = spark.read.parquet(os.path.join(root, "reservations.parquet")).agg(F.max("date")).first()[0]
    assert f.count() > 0
    assert f.filter(F.col("date") <= F.lit(last)).count() == 0
    assert f.filter(F.col("forecast_bookings") <= 0).count() == 0


def test_a_slot_booked_once_among_thousands_is_forecast(spark):
    # Made-up bookings: one slot holds 5,000 of them, another restaurant's only one.
    often = spark.range(5000).selectExpr("cast(id as string) AS id", "'a' AS restaurant_id",
                                         "timestamp'2025-03-03 20:00:00' AS date")
    once = spark.sql("SELECT 'x' AS id, 'b' AS restaurant_id, timestamp'2025-03-04 13:07:00' AS date")
    slots = models.seasonal_forecast(often.unionByName(once)).groupBy("restaurant_id").count().collect()
    assert {r.restaurant_id: r["count"] for r in slots} == {"a": 4, "b": 4}


def test_forecast_beats_a_zero_forecast_on_held_out_weeks(spark):
    import datetime as dt
    root = sf_dir("sf0.1")
    res = spark.read.parquet(os.path.join(root, "reservations.parquet"))
    m = models.forecast_backtest(res, dt.datetime(2026, 6, 1))
    assert m["slots"] > 0
    assert m["mse"] < m["zero_mse"], m


def test_classifier_clears_the_bar_on_the_small_tables_too(spark):
    root = sf_dir("sf0.01")
    out = run_dir(spark, "classifier-small")
    products = spark.read.parquet(os.path.join(root, "products.parquet"))
    train, test = models.split_products(products, f"{out}/split")
    m = models.held_out_accuracy(models.fit_category_model(train), test, train)
    assert m["accuracy"] >= 2 * m["majority_share"], m
