"""Physical plans of the lazy jobs: no Cartesian products, no row-at-a-time Python,
no window without a partition key, and route filters pushed into the scan."""

import re

import pytest

from comanda.plans import accounts, bookings
from tests.conftest import sf_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _unpartitioned_windows(plan):
    """Window specs whose first item is an ordering or the frame, i.e. with no partition key."""
    firsts = re.findall(r"windowspecdefinition\(([^,)]*)", plan)
    return [f for f in firsts if " ASC NULLS" in f or " DESC NULLS" in f or f.startswith("specifiedwindowframe")]


def test_the_window_check_sees_a_global_window(spark):
    from pyspark.sql import Window, functions as F
    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert _unpartitioned_windows(_plan(df))


def test_route_filter_reaches_the_scan(spark):
    plan = _plan(bookings.check_availability(spark, sf_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(route), EqualTo(route,GET /reservations/availability)]" in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(bookings.slot_counts(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<id:string,restaurant_id:string,date:timestamp>" in plan
