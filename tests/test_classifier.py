"""The category model: held-out accuracy and the shape of its predictions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import DATASETS, data_root
from tidepool.plans.classifier import fill_missing, is_held_out
from tidepool.sources.tables import read_table


@pytest.mark.parametrize("dataset", DATASETS)
def test_fill_missing(spark, dataset):
    served = read_table(spark, str(data_root() / dataset), "served_pins").withColumn("id_index", F.col("id_index").cast("int"))
    predictions, accuracy = fill_missing(served)
    assert accuracy is not None and accuracy >= 0.8
    rows = predictions.collect()
    missing = {r["id_index"] for r in served.where(F.col("category").isNull()).collect()}
    assert sorted(r["id_index"] for r in rows) == sorted(missing)
    seen = {r["category"] for r in served.where(F.col("category").isNotNull() & ~is_held_out(F.col("id_index"))).collect()}
    assert all(r["predicted_category"] in seen for r in rows)


def test_description_decides_without_title_and_tags(spark):
    # Made-up pins whose only text is the description.
    pins = [(i, "art" if i % 2 else "travel", None, None, "paint and brush" if i % 2 else "train and beach") for i in range(400)]
    pins += [(1001, None, None, None, "a brush with paint"), (1002, None, None, None, "a beach by train")]
    served = spark.createDataFrame(pins, "id_index int, category string, title string, tag_list string, description string")
    assert {r["id_index"]: r["predicted_category"] for r in fill_missing(served)[0].collect()} == {1001: "art", 1002: "travel"}
