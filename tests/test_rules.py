"""Edge cases of the record rules on small rows built here. The payloads are
made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from tidepool.operators import lake as lake_ops
from tidepool.operators import pins
from tidepool.operators.clean import clean_text
from tidepool.operators.topic import take_first_n
from tidepool.schema import CONTRACT_FIELDS, SERVED_COLUMNS, VALUE_COLUMNS

BASE = {
    "category": "diy",
    "index": 7,
    "unique_id": "u-1",
    "title": "A title",
    "description": "café ☕",
    "follower_count": "12k",
    "tag_list": "a,b",
    "is_image_or_video": "image",
    "image_src": "https://example.invalid/1.jpg",
    "downloaded": 1,
    "save_location": "/data/diy",
}


def body(**changes):
    rec = {**BASE, **changes}
    return json.dumps({k: v for k, v in rec.items() if v is not _MISSING})


_MISSING = object()


def clean_one(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    return clean_text(df, F.col("t")).first().asDict()


def test_take_first_n_of_no_messages(spark):
    none = spark.createDataFrame([], "value binary, partition int, offset long, timestamp timestamp")
    assert take_first_n(none, 5).collect() == []


def test_versions_of_a_key_busy_in_one_hour(spark):
    """The hour is cut into several ranges; versions run across their borders."""
    n = 400
    rows = spark.range(n, numPartitions=4).select(
        F.lit(1).alias("id_index"),
        *[F.lit(None).cast("int" if c == "downloaded" else "string").alias(c) for c in VALUE_COLUMNS if c != "title"],
        F.floor(F.col("id") / 50).cast("string").alias("title"),
        F.timestamp_micros(F.col("id")).alias("timestamp"),
        F.lit(0).alias("partition"),
        F.col("id").alias("offset"),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = sorted((r["version"], r["title"], r["messages"]) for r in pins.version_history(rows).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == [(i + 1, str(i), 50) for i in range(n // 50)]


def test_approx_hot_keys_of_few_rows(spark):
    rows = spark.createDataFrame([(7,), (7,), (None,)], "id_index int")
    assert [tuple(r) for r in pins.approx_hot_keys(rows).collect()] == [(7, 2.0)]
    assert pins.approx_hot_keys(rows.where("id_index is null")).collect() == []
    assert pins.approx_hot_keys(rows.where("id_index = 0")).collect() == []


def test_schema_drift_counts_long_integers_as_integers(spark):
    bodies = [('{"a": %s}' % ("1" * 40),), ('{"a": 1e3}',), ('{"a": 7.0}',), ('{"a": 7}',)]
    row = lake_ops.schema_drift(spark.createDataFrame(bodies, "body string")).first()
    assert (row["objects"], row["integers"], row["other_numbers"]) == (4, 2, 2)


@pytest.mark.parametrize(
    "text, problem",
    [
        ('{"a": 1}', None),
        ('{"a": "} {"} ', None),
        ('{"a": {"x": 1, "x": 2}}', None),
        ('{"a": 1}{"b": 2}', "not_json"),
        ('{"a": 1}}', "not_json"),
        ('{"a": 1}, {"b": 2}', "not_json"),
        ('{"a": 1}, "value": {"b": 2}', "not_json"),
        ('{"a": 1, "a": {}}', "repeated_name"),
        ('[{"a": 1, "a": 2}]', "not_object"),
        ("null", "not_object"),
        ("1, 2", "not_json"),
        ('{"a": 1', "not_json"),
        (" \n", "empty"),
    ],
)
def test_body_problem_and_trailing_text(spark, text, problem):
    from tidepool.functions.records import json_object, single_object
    from tidepool.operators.lake import body_problem

    body = F.col("t")
    row = spark.createDataFrame([(text,)], "t string").select(body_problem(body), single_object(body), json_object(body).isNotNull()).first()
    assert row[0] == problem and row[1] == (problem is None)
    assert row[2] == (problem is None and '"x": 2' not in text)
