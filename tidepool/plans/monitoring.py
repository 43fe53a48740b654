"""Monitoring reports, each a function of (spark, tables_root) reading the
``table_stats`` and ``replica_status`` scrape tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import monitoring as m
from tidepool.sources.tables import read_table


def _stats(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "table_stats")


def _status(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "replica_status")


def table_stats_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Labelled counter and gauge samples of every distinct table-statistics scrape."""
    return m.metric_samples(_stats(spark, root))


def replica_lag_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Replication lag in seconds per instance and scrape, 0 on a primary, never negative."""
    return m.replica_lag_metrics(_status(spark, root))


def replica_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily p50/p95/p99 of replication lag per replica instance."""
    return m.replica_lag_quantiles(_status(spark, root))


def counter_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per-second rates of every cumulative counter between consecutive scrapes, reset-aware."""
    return m.counter_rates(_stats(spark, root))


def latest_scrape(spark: SparkSession, root: str) -> DataFrame:
    """The most recent statistics scrape of every table."""
    return m.latest_scrape(_stats(spark, root))


def dead_tuples(spark: SparkSession, root: str) -> DataFrame:
    """Dead-row fraction and last vacuum time of every table, from its latest scrape."""
    return m.dead_tuples(_stats(spark, root))


def busiest_tables(spark: SparkSession, root: str) -> DataFrame:
    """The ten tables with the most row writes over the period."""
    return m.busiest_tables(_stats(spark, root))


def reset_events(spark: SparkSession, root: str) -> DataFrame:
    """Scrapes where a cumulative counter fell below its previous value (a statistics reset)."""
    return m.reset_events(_stats(spark, root))


def growth_daily(spark: SparkSession, root: str) -> DataFrame:
    """Live rows at each table's last scrape of a UTC day and the change from the day before."""
    return m.growth_daily(_stats(spark, root))


def failovers(spark: SparkSession, root: str) -> DataFrame:
    """Scrapes where an instance switched between primary and replica."""
    return m.failovers(_status(spark, root))


def exposition(spark: SparkSession, root: str) -> DataFrame:
    """Exposition text lines of each table's latest metric samples, as an exporter serves them."""
    return m.exposition(_stats(spark, root))


def daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily summary of every metric series, counters as increases, for long-term storage."""
    return m.daily_rollup(_stats(spark, root), _status(spark, root))
