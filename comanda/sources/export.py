"""Writing result sets as JSON lines in the API's response shape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from comanda.sources.schemas import RESTAURANTS

# ISO-8601 UTC text with milliseconds, as the API renders instants.
ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def iso_text(c: Column | str) -> Column:
    """An instant as ISO-8601 UTC text with milliseconds (session zone is UTC)."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, ISO_MILLIS)


def export_json(df: DataFrame, path: str) -> str:
    """Write ``df`` as JSON lines keeping null fields as JSON null.

    Timestamps are rendered as ISO-8601 UTC text first; text is written
    unchanged, Unicode included.
    """
    cols = [iso_text(f.name).alias(f.name) if f.dataType.typeName() == "timestamp" else F.col(f.name)
            for f in df.schema.fields]
    df.select(*cols).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path


def export_restaurants_json(spark: SparkSession, restaurants: DataFrame, path: str) -> DataFrame:
    """Export the restaurant list and read the written lines back as text columns."""
    cols = [f.name for f in RESTAURANTS.fields]
    export_json(restaurants.select(*cols), path)
    schema = ", ".join(f"{c} string" for c in cols)
    return spark.read.schema(schema).json(path)
