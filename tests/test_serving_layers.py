"""The merged view of batch and stream, plain lakes, pruned lakes and tag trends."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import brute
from helpers import DATASETS, data_root, spark_rows, table_rows
from tidepool.__main__ import main
from tidepool.operators import lake as lake_ops
from tidepool.operators import pins
from tidepool.plans import lake, served, topic
from tidepool.schema import MESSAGE_SCHEMA, SERVED_COLUMNS

NOON = dt.datetime(2026, 5, 1, 12, tzinfo=dt.timezone.utc)


@pytest.fixture(params=DATASETS)
def ds(request):
    root = data_root() / request.param
    return str(root), lambda t: table_rows(root, t)


def messages_of(spark, rows):
    """Made-up messages from (minutes after noon, offset, record)."""
    values = [(None, json.dumps(r).encode(), "pins", 0, o, NOON + dt.timedelta(minutes=m), 0) for m, o, r in rows]
    return spark.createDataFrame(values, MESSAGE_SCHEMA)


def test_pruned_lake(spark, ds, tmp_path):
    root, load = ds
    rows = load("lake_objects")
    by_key = defaultdict(list)
    for key, _run, landed, row, reason in brute.lake_assessed(rows):
        if reason is None:
            by_key[row["id_index"]].append((landed, key))
    body = {r["object_key"]: r["body"] for r in rows}
    gone = {b[1] for order in map(sorted, by_key.values()) for a, b in zip(order, order[1:]) if body[a[1]] == body[b[1]]}
    pruned = lake.pruned_objects(spark, root)
    assert {r["object_key"] for r in pruned.collect()} == set(body) - gone and gone
    assert lake_ops.prune_repeats(pruned).count() == len(body) - len(gone)
    rebuilt = lambda objects: sorted(spark_rows(lake_ops.winners(lake_ops.candidates(objects)).select(*SERVED_COLUMNS)), key=repr)
    assert rebuilt(pruned) == rebuilt(spark.read.parquet(f"{root}/lake_objects.parquet"))


def test_tag_trends(spark, ds):
    root, load = ds
    messages = load("pin_messages")
    first, carried = min(m["timestamp"] for m in messages).date(), defaultdict(set)
    for ts, _p, _o, row in brute.messages_cleaned(messages):
        if row["id_index"] is not None and row["tag_list"] is not None:
            for tag in row["tag_list"].split(","):
                if tag.strip(" "):
                    carried[ts.date(), tag.strip(" ")].add(row["id_index"])
    days = [dt.timedelta(days=i) for i in range(1, 8)]
    want = {
        (day, tag, len(ids), None if (day - first).days < 7 else sum(len(carried.get((day - d, tag), ())) for d in days) / 7)
        for (day, tag), ids in list(carried.items())
    }
    got = spark_rows(topic.tag_trends(spark, root))
    assert len(got) == len(want) and {(d, t, n, a and round(a, 9)) for d, t, n, a in got} == {(d, t, n, a and round(a, 9)) for d, t, n, a in want}


def test_days_without_a_tag_count_as_zero(spark):
    day = 24 * 60
    record = lambda i, tags: {"index": i, "tag_list": tags}
    rows = [(0, 0, {}), (7 * day, 1, record(1, "a, a ,, b")), (7 * day, 2, record(2, "a")), (10 * day, 3, record(1, "a")), (20 * day, 4, record(1, "a"))]
    got = {(str(r["day"]), r["tag"]): (r["pins"], r["prior_avg"]) for r in pins.tag_trends(messages_of(spark, rows)).collect()}
    assert got == {("2026-05-08", "a"): (2, 0.0), ("2026-05-08", "b"): (1, 0.0), ("2026-05-11", "a"): (1, 2 / 7), ("2026-05-21", "a"): (1, 0.0)}


def test_media_overview_counts_every_served_pin(spark):
    root = str(data_root() / "sf0.01")
    after = lake.served_after_load(spark, root)
    want = after.groupBy("is_image_or_video", "downloaded").agg(F.count("*").alias("pins"))
    got = served.served_sql_by_media(spark, root)
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(want), key=repr)


def test_commands_for_plain_lakes_and_sql(spark, tmp_path, capsys):
    (tmp_path / "lake" / "run-a").mkdir(parents=True)
    (tmp_path / "lake" / "run-a" / "0.json").write_text('{"index": 5, "title": "made up"}')
    table = str(tmp_path / "served")
    assert main(["plain-load", str(tmp_path / "lake"), table, str(tmp_path / "q")]) == 0
    feed = tmp_path / "topic"
    messages_of(spark, [(0, 1, {"index": 6, "title": "sent"})]).write.parquet(str(feed))
    live = [str(feed), str(tmp_path / "live"), str(tmp_path / "cp"), "--quarantine", str(tmp_path / "k"), "--since", "2026-05-01T12:00+00:00", "--once"]
    assert main(["stream-live", *live]) == 0
    capsys.readouterr()
    assert main(["sql", "SELECT id_index, layer, title FROM pins", table, "--live", str(tmp_path / "live")]) == 0
    out = capsys.readouterr().out
    rows = {tuple(c.strip() for c in line.strip("|").split("|")) for line in out.splitlines() if line.startswith("|")}
    assert {("5", "batch", "made up"), ("6", "stream", "sent")} <= rows
