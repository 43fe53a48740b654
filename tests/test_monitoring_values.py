"""Monitoring and topic reports against values worked out by hand. The scrapes
and messages are made up: a counter reset, a NULL counter, a missing day and a
repeated row."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import spark_rows
from tidepool.operators import monitoring, topic

T = dt.datetime(2026, 11, 1, 12)
SECOND, DAY = dt.timedelta(seconds=1), dt.timedelta(days=1)
A, B = ("db", "public", "a"), ("db", "public", "b")
RESET = T + 200 * SECOND


def scrape(table, at, **values):
    row = {c: None if c in monitoring.MAINTENANCE_TIMES else 0 for c in monitoring.SAMPLE_COLUMNS} | values
    return (at, *table, *row.values())


@pytest.fixture(scope="module")
def stats(spark):
    second = scrape(A, T + 100 * SECOND, n_tup_ins=300, n_live_tup=20)
    rows = [
        scrape(A, T, n_tup_ins=100, n_live_tup=10),
        second,
        second,
        scrape(A, RESET, n_tup_ins=50, n_live_tup=30),
        scrape(A, T + 2 * DAY, n_tup_ins=None, n_live_tup=60),
        scrape(A, T + 3 * DAY, n_tup_ins=80, n_live_tup=70, n_dead_tup=30, last_vacuum=T, last_autovacuum=T + DAY),
        scrape(B, T, n_tup_ins=9000),
    ]
    kinds = [f"{c} {'timestamp' if c in monitoring.MAINTENANCE_TIMES else 'bigint'}" for c in monitoring.SAMPLE_COLUMNS]
    return spark.createDataFrame(rows, ", ".join(["snapshot_at timestamp, datname string, schemaname string, relname string", *kinds]))


def test_counter_rates(stats):
    rates = monitoring.counter_rates(stats).where("counter = 'n_tup_ins'").orderBy("snapshot_at")
    assert [r["rate"] for r in rates.collect()] == [2.0, 0.5, None, None]


def test_reset_events(stats):
    assert spark_rows(monitoring.reset_events(stats)) == [(*A, RESET, T + 100 * SECOND)]


def test_busiest_tables(stats):
    assert spark_rows(monitoring.busiest_tables(stats)) == [(1, *A, 250), (2, *B, 0)]


def test_latest_scrape_and_dead_tuples(stats):
    latest = {r["relname"]: (r["snapshot_at"], r["n_tup_ins"]) for r in monitoring.latest_scrape(stats).collect()}
    assert latest == {"a": (T + 3 * DAY, 80), "b": (T, 9000)}
    assert sorted(spark_rows(monitoring.dead_tuples(stats))) == [(*A, 70, 30, 0.3, T + DAY), (*B, 0, 0, None, None)]


def test_growth_needs_the_day_before(stats):
    rows = monitoring.growth_daily(stats).where("relname = 'a'").orderBy("day")
    day = T.date()
    assert [tuple(r)[3:] for r in rows.collect()] == [(day, 30, None), (day + 2 * DAY, 60, None), (day + 3 * DAY, 70, 10)]


def test_metric_samples(stats):
    samples = monitoring.metric_samples(stats)
    assert samples.count() == 6 * 19
    last = {r["metric"]: (r["kind"], r["value"]) for r in samples.where("relname = 'a'").orderBy("snapshot_at").collect()}
    assert last["pg_stat_user_tables_n_tup_ins"] == ("counter", 80.0)
    assert last["pg_stat_user_tables_n_live_tup"] == ("gauge", 70.0)
    assert last["pg_stat_user_tables_last_analyze"] == ("gauge", 0.0)
    # 2026-11-01 12:00 UTC in seconds since 1970.
    assert last["pg_stat_user_tables_last_vacuum"] == ("gauge", 1793534400.0)


def test_replica_lag_and_failovers(spark):
    rows = [
        ("r", True, T, T - 5 * SECOND),
        ("r", True, T, T - 5 * SECOND),
        ("r", False, T + DAY, None),
        ("r", True, T + 2 * DAY, None),
        ("r", True, T + 3 * DAY, T + 4 * DAY),
    ]
    status = spark.createDataFrame(rows, "instance string, in_recovery boolean, as_of timestamp, last_replay timestamp")
    lag = monitoring.replica_lag_metrics(status).orderBy("as_of")
    assert [r["value"] for r in lag.collect()] == [5.0, 0.0, 0.0, 0.0]
    assert sorted(spark_rows(monitoring.failovers(status))) == [("r", T + DAY, "primary"), ("r", T + 2 * DAY, "replica")]


def test_partition_summary_and_replay(spark):
    rows = [(0, 0, T, b"ab"), (0, 1, T + DAY, None), (0, 4, T - DAY, b"c"), (1, 7, T, b"d")]
    messages = spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, value binary")
    summary = sorted(spark_rows(topic.partition_summary(messages)))
    assert summary == [(0, 3, 0, 4, 2, T - DAY, T + DAY, 3), (1, 1, 7, 7, 0, T, T, 1)]
    replayed = sorted(spark_rows(topic.replay_range(messages, {0: (1, 4)})))
    assert replayed == [(0, 1, T + DAY, None), (1, 7, T, "d")]
