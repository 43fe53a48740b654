"""Shapes of the physical plans: cleaning stays one JVM projection, keyed
results never funnel through a single partition, filters reach the scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helpers import data_root
from tidepool.operators import pins
from tidepool.operators.clean import clean_messages
from tidepool.plans import lake, topic
from tidepool.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def root():
    return str(data_root() / "sf0.01")


def test_cleaning_is_one_projection_without_python(spark):
    p = plan(clean_messages(read_table(spark, root(), "pin_messages")))
    assert "Exchange" not in p
    assert not any(n in p for n in PYTHON_NODES)
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint>" in p


def test_keyed_results_have_no_single_partition_step(spark):
    for df in (
        topic.version_history(spark, root()),
        topic.served_as_of(spark, root()),
        lake.served_after_load(spark, root()),
        topic.late_messages(spark, root()),
        topic.duplicate_key_versions(spark, root()),
    ):
        p = plan(df)
        assert "SinglePartition" not in p
        assert not any(n in p for n in PYTHON_NODES)


def test_cutoff_filter_reaches_the_scan(spark):
    msgs = read_table(spark, root(), "pin_messages")
    cut = dt.datetime(2026, 11, 15, tzinfo=dt.timezone.utc)
    p = plan(pins.latest_per_key(clean_messages(msgs.where(F.col("timestamp") <= F.lit(cut)), keep=("timestamp", "partition", "offset"))))
    assert "PushedFilters: [IsNotNull(timestamp), LessThanOrEqual(timestamp," in p


def test_served_report_reads_only_needed_columns(spark):
    p = plan(lake.served_after_load(spark, root()).groupBy("category").count())
    assert "ReadSchema: struct<id_index:bigint,category:string>" in p


def test_loads_scan_the_lake_at_most_once(spark):
    for df in (lake.served_after_load(spark, root()), lake.change_log(spark, root())):
        assert plan(df).count("body:string") <= 1
