"""Writing results, and a versioned folder of tables with atomic switch-over.

Parquet folders cannot be changed row by row, so every write goes to a new
path. A *table set* is a folder holding numbered versions of several tables
and a commit log; a version becomes visible only when its commit record is
written, after all its tables are complete, so readers see either the old
or the new set, never a mix.

A table may lie in several folders. Appending writes the new rows to a folder of
their own and leaves the others as they are, so it costs what the new rows cost, and
a write that was stopped halfway leaves nothing behind that a reader could see.
"""

from __future__ import annotations

import time
import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, functions as F


def write_parquet(df: DataFrame, path: str) -> str:
    """Write ``df`` to a path that must not exist yet."""
    df.write.mode("errorifexists").parquet(path)
    return path


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and return the written copy.

    Reading the written files back cuts the lineage, so a result that is
    both stored and returned is computed only once.
    """
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever store it names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


class Part(NamedTuple):
    """A folder with rows of a table, and how many."""

    path: str
    rows: int


def write_part(df: DataFrame, path: str) -> Part:
    """Write ``df`` to a new path; its rows are counted while they are written."""
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return Part(path, int(obs.get["rows"]))


def stored_part(spark: SparkSession, path: str) -> Part:
    """A table written elsewhere, as a part of a table set."""
    return Part(path, spark.read.parquet(path).count())


def read_parts(spark: SparkSession, parts: list[Part], schema=None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*(p.path for p in parts))


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


COMMIT_SCHEMA = "version string, table_name string, rows_written bigint, path string"


def commit_parts(spark: SparkSession, root: str, tables: dict[str, list[Part]], version: str | None = None) -> str:
    """Make tables that are already written the next version of the table set at ``root``.

    Versions are ordered as text; the newest committed one is current. A
    caller may name the version (for example after a stream batch id).
    """
    version = version or _new_version()
    record = spark.createDataFrame([(version, name, p.rows, p.path) for name, parts in tables.items() for p in parts], COMMIT_SCHEMA)
    # The commit record is one small file, written last; until it exists the
    # version is invisible to readers.
    record.coalesce(1).write.mode("errorifexists").json(f"{root.rstrip('/')}/_commits/version={version}")
    return version


def commit_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame],
                  version: str | None = None) -> tuple[str, dict[str, int]]:
    """Write a new version of the table set at ``root`` and make it current.

    Returns the version id and the number of rows written per table.
    """
    version = version or _new_version()
    parts = {name: write_part(df, f"{root.rstrip('/')}/v/{version}/{name}") for name, df in tables.items()}
    commit_parts(spark, root, {name: [p] for name, p in parts.items()}, version)
    return version, {name: p.rows for name, p in parts.items()}


def append_rows(spark: SparkSession, root: str, rows: dict[str, DataFrame]) -> dict[str, int]:
    """Add rows to tables of the set at ``root``; return how many were added to each.

    Only the new rows are written. All tables grow at once, in one new version.
    """
    version = _new_version()
    added = {name: write_part(df, f"{root.rstrip('/')}/v/{version}/{name}") for name, df in rows.items()}
    tables = current_tables(spark, root)
    commit_parts(spark, root, tables | {name: [*tables.get(name, []), p] for name, p in added.items() if p.rows}, version)
    return {name: p.rows for name, p in added.items()}


def _commits(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(COMMIT_SCHEMA).json(f"{root.rstrip('/')}/_commits/*")


def current_version(spark: SparkSession, root: str) -> str | None:
    """The latest committed version at ``root``, or None if there is none."""
    try:
        row = _commits(spark, root).agg(F.max("version")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # no commit yet
    return row[0] if row else None


def commit_log(spark: SparkSession, root: str, version: str) -> DataFrame:
    return spark.read.schema(COMMIT_SCHEMA).json(f"{root.rstrip('/')}/_commits/version={version}")


def committed_paths(spark: SparkSession, root: str, name: str) -> list[str]:
    """The paths of table ``name`` in all committed versions, for tables that each version adds to."""
    if current_version(spark, root) is None:
        return []
    return [r.path for r in _commits(spark, root).filter(F.col("table_name") == name).select("path").distinct().collect()]


def current_tables(spark: SparkSession, root: str) -> dict[str, list[Part]]:
    """The parts of every table in the current version of the table set."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    tables: dict[str, list[Part]] = {}
    for r in commit_log(spark, root, version).collect():
        tables.setdefault(r.table_name, []).append(Part(r.path, r.rows_written))
    return tables


def read_current(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Read table ``name`` of the current version of the table set."""
    return read_parts(spark, current_tables(spark, root)[name], schema)
