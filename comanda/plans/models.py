"""Learned jobs: dish categories from product text, and slot demand forecasts."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from comanda.operators import models
from comanda.session import run_dir
from comanda.sources.store import write_and_read
from comanda.sources.tables import read_table


def menu_category_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Learn product categories from text and assign one to every dish.

    Writes the fitted pipeline and a metrics file with the held-out
    accuracy next to the predictions.
    """
    out = run_dir(spark, "menu_category_classifier")
    train, test = models.split_products(read_table(spark, root, "products"), f"{out}/split")
    model = models.fit_category_model(train)
    model.write().save(f"{out}/model")
    metrics = models.held_out_accuracy(model, test, train)
    spark.createDataFrame([(json.dumps(metrics),)], "metrics string").coalesce(1).write.text(f"{out}/metrics")
    dishes = read_table(spark, root, "menus").select("id", "name", "description")
    return write_and_read(spark, models.predict_categories(model, dishes), f"{out}/predictions")


def slot_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected bookings per restaurant slot over the four weeks after the history."""
    out = run_dir(spark, "slot_demand_forecast")
    return write_and_read(spark, models.seasonal_forecast(read_table(spark, root, "reservations")),
                          f"{out}/forecast")
