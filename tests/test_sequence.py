"""The blocked ordered scans, forced to use many small blocks, against plain
Python scans."""

from __future__ import annotations

import random

import pytest

import brute
from helpers import DATASETS, data_root, spark_rows, table_rows
from tidepool.operators.sequence import offset_block, with_neighbors, with_prior_max
from tidepool.operators.topic import late_messages
from tidepool.sources.tables import read_table


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("block_size", [1, 7, 64])
def test_late_messages_across_blocks(spark, dataset, block_size):
    root = data_root() / dataset
    expected = {(p, o): (ts, round(s, 6)) for p, o, ts, s in brute.prior_max_late(table_rows(root, "pin_messages"))}
    got = late_messages(read_table(spark, str(root), "pin_messages"), block_size=block_size)
    assert {(r[0], r[1]): (r[2], round(r[3], 6)) for r in spark_rows(got)} == expected


def _rows():
    # Made-up rows: one very hot key and a few small ones, values repeating.
    rng = random.Random(7)
    rows = []
    for i in range(600):
        key = 1 if i % 3 else rng.randint(2, 6)
        rows.append((key, i, rng.choice(["a", "b", None])))
    rng.shuffle(rows)
    return rows


def test_neighbors_and_positions_with_a_hot_key(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k int, o long, v string")
    out = with_neighbors(
        df, ["k"], ["o"], offset_block("o", 16), "v",
        prev_name="prev", next_name="next", position_name="pos", count_name="n",
    )
    got = {(r["k"], r["o"]): (r["prev"], r["next"], r["pos"], r["n"]) for r in out.collect()}
    per = {}
    for k, o, v in sorted(rows):
        per.setdefault(k, []).append((o, v))
    for k, items in per.items():
        for i, (o, v) in enumerate(items):
            prev = (items[i - 1][1],) if i > 0 else None
            nxt = (items[i + 1][1],) if i + 1 < len(items) else None
            g = got[(k, o)]
            assert (tuple(g[0]) if g[0] is not None else None) == prev
            assert (tuple(g[1]) if g[1] is not None else None) == nxt
            assert (g[2], g[3]) == (i + 1, len(items))


def test_prior_max_with_a_hot_key(spark):
    rows = _rows()
    df = spark.createDataFrame([(k, o, (o * 37) % 101) for k, o, _ in rows], "k int, o long, x long")
    out = with_prior_max(df, ["k"], ["o"], offset_block("o", 16), "x", "pm")
    got = {(r["k"], r["o"]): r["pm"] for r in out.collect()}
    best = {}
    for k, o, _ in sorted(rows):
        assert got[(k, o)] == best.get(k)
        x = (o * 37) % 101
        best[k] = x if best.get(k) is None else max(best[k], x)
