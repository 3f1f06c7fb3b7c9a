"""Reading the stored tables and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from comanda.session import prepare, table_path
from comanda.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its explicit schema."""
    prepare(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def distinct_requests(requests: DataFrame, *routes: str) -> DataFrame:
    """One row per request_id, optionally restricted to some routes.

    Redeliveries are identical rows, so the distinct rows are the distinct
    requests; ``distinct`` plans as a hash aggregate with a map-side partial
    step, cheaper than keeping the first copy per id with a sort. The route
    filter is applied first so that it reaches the Parquet scan.
    """
    if routes:
        requests = requests.filter(F.col("route").isin(*routes))
    return requests.distinct()


def read_requests(spark: SparkSession, root: str, *routes: str) -> DataFrame:
    return distinct_requests(read_table(spark, root, "api_requests"), *routes)


def distinct_by_id(df: DataFrame) -> DataFrame:
    """Collapse exact copies of rows that share an id (bookings, orders).

    Rows with the same id are copies, so the distinct rows of any projection
    that keeps ``id`` hold each id once.
    """
    return df.distinct()


def spread(df: DataFrame) -> DataFrame:
    """Give a small input at least one partition per core before CPU-heavy work.

    A small Parquet file is a single split, so tokenizing it would run in
    one task; a large input already has many splits and is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
