"""Learned jobs: a dish category classifier and a slot demand forecast.

The classifier is a Spark ML pipeline over word tokens (name words tagged
as such and counted three times, distinct description words once), hashed
term counts, IDF weights and multinomial naive Bayes: training is one
aggregation pass, the model's size depends on the feature count and the
labels only, and it is trained and applied on executors.
The forecast is a seasonal average: bookings per restaurant, weekday and
time of day over the weeks of history, projected onto future dates.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from comanda.functions.ranking import global_rank
from comanda.functions.text import tokens
from comanda.sources.tables import distinct_by_id, spread

N_FEATURES = 1 << 16
HOLDOUT_SHARE = 0.1
NAME_WEIGHT = 3


def _text(df: DataFrame) -> DataFrame:
    """Feature tokens: tagged name words weighted up, each description word once."""
    name = F.transform(tokens("name"), lambda t: F.concat(F.lit("name:"), t))
    return df.withColumn("tokens", F.flatten(F.array(*([name] * NAME_WEIGHT),
                                                     F.array_distinct(tokens("description")))))


def category_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="skip"),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=N_FEATURES),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.03),
    ])


def split_products(products: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """(training, held-out) rows: labelled products, the last tenth by id held out."""
    labelled = products.filter(F.col("category").isNotNull()).withColumn("label_text", F.trim("category"))
    ranked = global_rank(labelled, "id", f"{work}/ranked")
    n = ranked.count()
    cut = n - max(1, int(round(n * HOLDOUT_SHARE)))
    return ranked.filter(F.col("rank") <= cut), ranked.filter(F.col("rank") > cut)


def fit_category_model(train: DataFrame) -> PipelineModel:
    return category_pipeline().fit(_text(spread(train)))


def predict_categories(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``id, predicted_category, confidence`` for rows with name and description."""
    labels = model.stages[0].labels
    # The label indexer is needed for training only; scoring starts after it.
    scored = PipelineModel(model.stages[1:]).transform(_text(spread(rows)))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    return to_label.transform(scored).select(
        "id", "predicted_category", F.array_max(vector_to_array("probability")).alias("confidence"))


def held_out_accuracy(model: PipelineModel, test: DataFrame, train: DataFrame) -> dict[str, float]:
    """Accuracy on held-out rows and the share of the most frequent training label."""
    pred = predict_categories(model, test).join(test.select("id", "label_text"), "id")
    acc = pred.agg(F.avg((F.col("predicted_category") == F.col("label_text")).cast("double")),
                   F.count(F.lit(1))).first()
    majority = (train.groupBy("label_text").count()
                .agg(F.max("count") / F.sum("count"), F.sum("count")).first())
    return {"accuracy": float(acc[0] or 0.0), "held_out": int(acc[1]),
            "majority_share": float(majority[0] or 0.0), "trained": int(majority[1] or 0)}


def seasonal_forecast(reservations: DataFrame, horizon_days: int = 28, cutoff=None) -> DataFrame:
    """Expected bookings per restaurant slot over the days after the history.

    Multiplicative seasonal model: a restaurant's bookings per week of
    history times the share of all bookings that fall on the slot's weekday
    and time of day. Pooling the weekly pattern over all restaurants keeps
    sparse slots from being forecast from a handful of bookings. History is
    every booked slot before ``cutoff`` (default: after the last booked
    slot); the horizon is the ``horizon_days`` days from the cutoff's day on.
    A restaurant's slots are the weekdays and times it was ever booked for,
    however rarely. Bookings without a restaurant or date have no slot.
    """
    res = distinct_by_id(reservations.select("id", "restaurant_id", "date"))
    if cutoff is not None:
        res = res.filter(F.col("date") < F.lit(cutoff).cast("timestamp"))
        first_day = F.to_date(F.lit(cutoff).cast("timestamp"))
    else:
        first_day = F.date_add(F.to_date(F.col("last")), 1)
    res = res.withColumn("dow", F.dayofweek("date")).withColumn("slot_time", F.date_format("date", "HH:mm"))
    bounds = res.agg(F.min("date").alias("first"), F.max("date").alias("last"), F.count(F.lit(1)).alias("total"))
    days = bounds.select(
        F.explode(F.sequence(first_day, F.date_add(first_day, horizon_days - 1))).alias("day"),
        F.greatest(F.datediff(first_day, F.to_date("first")) / 7.0, F.lit(1.0)).alias("weeks"), "total") \
        .withColumn("dow", F.dayofweek("day"))
    shares = res.groupBy("dow", "slot_time").agg(F.count(F.lit(1)).alias("n"))
    rates = res.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("bookings"))
    slots = res.select("restaurant_id", "dow", "slot_time").distinct()
    # One row for each day of the horizon, whatever the data size.
    out = (slots.join(rates, "restaurant_id").join(shares, ["dow", "slot_time"]).join(F.broadcast(days), "dow")
           .withColumn("share", F.col("n") / F.col("total")))
    slot = F.to_timestamp(F.concat_ws(" ", F.col("day").cast("string"), F.col("slot_time")), "yyyy-MM-dd HH:mm")
    forecast = F.col("bookings") / F.col("weeks") * F.col("share")
    return out.select("restaurant_id", slot.alias("date"), forecast.alias("forecast_bookings"),
                      F.col("weeks").alias("history_weeks"), (forecast >= 10).alias("expected_full"))


def forecast_backtest(reservations: DataFrame, cutoff, horizon_days: int = 28) -> dict[str, float]:
    """Mean squared error per slot of the forecast made at ``cutoff``, and of a zero forecast.

    Slots are those forecast or booked in the horizon after the cutoff. The
    forecast is a mean, so squared error is the loss it should lower (most
    slots are empty, and absolute error would favour forecasting zero).
    """
    fc = seasonal_forecast(reservations, horizon_days, cutoff).select("restaurant_id", "date", "forecast_bookings")
    start = F.lit(cutoff).cast("timestamp")
    actual = (distinct_by_id(reservations.select("id", "restaurant_id", "date"))
              .filter((F.col("date") >= F.date_trunc("day", start))
                      & (F.col("date") < F.date_trunc("day", start) + F.make_interval(days=F.lit(horizon_days))))
              .groupBy("restaurant_id", "date").agg(F.count(F.lit(1)).alias("actual")))
    both = fc.join(actual, ["restaurant_id", "date"], "full").fillna(0, ["forecast_bookings", "actual"])
    err = F.col("forecast_bookings") - F.col("actual")
    row = both.agg(F.avg(err * err), F.avg((F.col("actual") * F.col("actual")).cast("double")),
                   F.count(F.lit(1))).first()
    return {"mse": float(row[0] or 0.0), "zero_mse": float(row[1] or 0.0), "slots": int(row[2])}
