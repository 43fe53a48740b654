"""Jobs that write: the daily load, full rebuild, incremental load, landing,
compaction and intake publish, run on small tables into temporary
folders."""

from __future__ import annotations

import json

import pytest

from helpers import data_root, spark_rows
from tidepool.plans import lake
from tidepool.plans.served import CATEGORY_OVERVIEW_SQL, run_sql
from tidepool.schema import SERVED_COLUMNS
from tidepool.sources.tables import read_table


def tables():
    return str(data_root() / "sf0.01")


def _sorted(df):
    return sorted(spark_rows(df.select(*SERVED_COLUMNS)), key=repr)


def test_served_sql_overview(spark):
    root = tables()
    served = lake.served_after_load(spark, root)
    rows = run_sql(spark, served, CATEGORY_OVERVIEW_SQL).collect()
    assert sum(r["pins"] for r in rows) == served.count()


def test_quarantine_of_a_clean_lake_is_empty(spark, tmp_path):
    rows = [("a/1.json", "a", None, '{"index": 1}')]
    folder = tmp_path / "tables"
    spark.createDataFrame(rows, "object_key string, run_id string, landed_at timestamp, body string").write.parquet(str(folder / "lake_objects.parquet"))
    assert lake.malformed_quarantine(spark, str(folder)).collect() == []


def test_work_folder_must_be_shared_on_a_cluster():
    from types import SimpleNamespace

    from tidepool.session import checkpoint_root

    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077")
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default), sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
