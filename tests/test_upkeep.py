"""Landing that resumes, and upkeep of the served table in key buckets."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import brute
from helpers import DATASETS, data_root, spark_rows, table_rows
from tidepool.operators import monitoring as rollup
from tidepool.plans import monitoring, topic
from tidepool.plans.lake import compact
from tidepool.schema import KEY, SERVED_SCHEMA

NOON = dt.datetime(2026, 5, 1, 12, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


@pytest.fixture(params=DATASETS)
def ds(request):
    root = data_root() / request.param
    return str(root), lambda t: table_rows(root, t)


@pytest.fixture
def tables():
    """One table set, for jobs of about thirty runs each."""
    root = data_root() / DATASETS[-1]
    return str(root), lambda t: table_rows(root, t)


def normal(rows):
    """Rows with the spacing of JSON texts made equal; lists become tuples."""

    def value(v):
        if isinstance(v, str) and v[:1] in ("{", "["):
            return json.dumps(json.loads(v), sort_keys=True)
        return tuple(v) if isinstance(v, list) else v

    return {tuple(map(value, r)) for r in rows}


def pin_rows(spark, titles):
    """Made-up served rows from key and title."""
    return spark.createDataFrame([(k, t, *[None] * 9) for k, t in titles.items()], SERVED_SCHEMA)


def titles(df):
    return {r[KEY]: r["title"] for r in df.collect()}


def test_daily_rollup(spark, ds):
    root, _ = ds
    series = defaultdict(set)
    for at, d, s, r, metric, kind, value in spark_rows(monitoring.table_stats_metrics(spark, root)):
        series[metric, d, s, r, None, kind].add((at, value))
    for instance, at, metric, kind, value in spark_rows(monitoring.replica_lag_metrics(spark, root)):
        series[metric, None, None, None, instance, kind].add((at, value))
    want = {}
    for (*labels, kind), samples in series.items():
        before, days = None, defaultdict(list)
        for at, value in sorted(s for s in samples if s[1] is not None):
            days[at.date()].append((value, 0 if before is None else value if value < before else value - before))
            before = value
        for day, seen in days.items():
            values = [v for v, _ in seen]
            grown = sum(g for _, g in seen) if kind == "counter" else None
            want[(*labels, day)] = (kind, len(values), min(values), max(values), pytest.approx(sum(values) / len(values)), values[-1], grown)
    got = {r[:6]: r[6:] for r in spark_rows(monitoring.daily_rollup(spark, root))}
    assert got == want


def test_follower_growth(spark, ds):
    root, load = ds
    last, want = {}, {}
    for ts, p, o, row in brute.messages_cleaned(load("pin_messages")):
        m = re.fullmatch("([0-9]+)([kM]?)", row["follower_count"] or "")
        n = m and int(m[1]) * {"": 1, "k": 10**3, "M": 10**6}[m[2]]
        if row[KEY] is not None and m and n < 2**63:
            last[row[KEY], ts.date()] = max(last.get((row[KEY], ts.date()), ((),)), ((ts, p, o), n))
    before = {}
    for (k, day), (_, n) in sorted(last.items()):
        want[k, day] = (n, n - before[k] if k in before else None)
        before[k] = n
    got = spark_rows(topic.follower_growth(spark, root))
    assert len(got) == len(want) and {r[:2]: r[2:] for r in got} == want


def test_rollup_sorts_scrapes_and_not_samples(spark):
    # One made-up scrape.
    times = ("snapshot_at", *rollup.MAINTENANCE_TIMES)
    kinds = {c: "string" if c in rollup.TABLE else "timestamp" if c in times else "bigint" for c in rollup.STATS_COLUMNS}
    values = {"string": "a", "timestamp": NOON, "bigint": 1}
    stats = spark.createDataFrame([tuple(values[k] for k in kinds.values())], ", ".join(f"{c} {k}" for c, k in kinds.items()))
    status = spark.createDataFrame([("db", False, NOON, None)], "instance string, in_recovery boolean, as_of timestamp, last_replay timestamp")
    plan = rollup.daily_rollup(stats, status)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Window")
