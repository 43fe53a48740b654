"""Monitoring of the serving databases: table-activity scrapes and replica
status become metric samples, rates, resets and reports.

Scrapes arrive with exact repeats; every operator first keeps distinct rows.
Per-table (or per-instance) windows are used for consecutive-scrape logic:
their size is bounded by the scrape count of one table over the period, not
by data volume, so no window group grows with the served data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.timeparts import epoch_seconds, seconds_between, utc_date

TABLE = ("datname", "schemaname", "relname")
LABELS = TABLE

COUNTERS = (
    "seq_scan",
    "seq_tup_read",
    "idx_scan",
    "idx_tup_fetch",
    "n_tup_ins",
    "n_tup_upd",
    "n_tup_del",
    "n_tup_hot_upd",
    "vacuum_count",
    "autovacuum_count",
    "analyze_count",
    "autoanalyze_count",
)
GAUGES = ("n_live_tup", "n_dead_tup", "n_mod_since_analyze")
MAINTENANCE_TIMES = ("last_vacuum", "last_autovacuum", "last_analyze", "last_autoanalyze")

# Sample order of one scrape: the statistics view's column order.
SAMPLE_COLUMNS = (
    "seq_scan",
    "seq_tup_read",
    "idx_scan",
    "idx_tup_fetch",
    "n_tup_ins",
    "n_tup_upd",
    "n_tup_del",
    "n_tup_hot_upd",
    "n_live_tup",
    "n_dead_tup",
    "n_mod_since_analyze",
    "last_vacuum",
    "last_autovacuum",
    "last_analyze",
    "last_autoanalyze",
    "vacuum_count",
    "autovacuum_count",
    "analyze_count",
    "autoanalyze_count",
)

STATS_PREFIX = "pg_stat_user_tables_"
LAG_METRIC = "pg_replication_lag"

STATS_COLUMNS = ("snapshot_at", *TABLE, *SAMPLE_COLUMNS)


def distinct_stats(stats: DataFrame) -> DataFrame:
    """Scrapes with exact repeats removed."""
    return stats.select(*STATS_COLUMNS).dropDuplicates()


def stats_report(stats: DataFrame) -> DataFrame:
    """The scrape as the exporter queries it: maintenance times default to
    the epoch when NULL; counters and gauges keep their NULLs."""
    epoch = F.timestamp_seconds(F.lit(0))
    return stats.select(
        *[F.coalesce(F.col(c), epoch).alias(c) if c in MAINTENANCE_TIMES else F.col(c) for c in STATS_COLUMNS]
    )


def _sample_value(c: str) -> Column:
    if c in MAINTENANCE_TIMES:
        return epoch_seconds(F.col(c))
    return F.col(c).cast("double")


def metric_samples(stats: DataFrame) -> DataFrame:
    """19 labelled samples per distinct scrape: counters and gauges as
    doubles, maintenance times as epoch seconds (0 when never run)."""
    return stats_samples(stats_report(distinct_stats(stats)))


def stats_samples(report: DataFrame, growth: dict[str, Column] | None = None) -> DataFrame:
    """The samples of each row of a report; with ``growth``, also that of each counter
    (NULL for gauges)."""
    samples = F.array(
        *[
            F.struct(
                F.lit(STATS_PREFIX + c).alias("metric"),
                F.lit("counter" if c in COUNTERS else "gauge").alias("kind"),
                _sample_value(c).alias("value"),
                *([] if growth is None else [growth.get(c, F.lit(None).cast("double")).alias("growth")]),
            )
            for c in SAMPLE_COLUMNS
        ]
    )
    return report.select("snapshot_at", *LABELS, F.inline(samples))


def replica_lag(status: DataFrame) -> Column:
    """Seconds a replica is behind: 0 on a primary, never negative, 0 when
    nothing was replayed."""
    behind = F.greatest(F.lit(0.0), seconds_between(F.col("last_replay"), F.col("as_of")))
    return F.when(~F.col("in_recovery"), F.lit(0.0)).otherwise(F.coalesce(behind, F.lit(0.0)))


def replica_lag_metrics(status: DataFrame) -> DataFrame:
    """One lag sample per distinct (instance, scrape)."""
    d = status.select("instance", "in_recovery", "as_of", "last_replay").dropDuplicates()
    return d.select(
        "instance", "as_of", F.lit(LAG_METRIC).alias("metric"), F.lit("gauge").alias("kind"), replica_lag(d).alias("value")
    )


def replica_lag_quantiles(status: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95, p99 of lag per replica instance and UTC day."""
    d = status.select("instance", "in_recovery", "as_of", "last_replay").dropDuplicates().where("in_recovery")
    q = F.percentile_approx(replica_lag(d), [0.5, 0.95, 0.99], accuracy)
    return (
        d.groupBy("instance", utc_date(F.col("as_of")).alias("day"))
        .agg(q.alias("q"))
        .select(
            "instance",
            "day",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p95"),
            F.col("q")[2].alias("p99"),
        )
    )


def _with_previous(stats: DataFrame, columns) -> DataFrame:
    w = Window.partitionBy(*TABLE).orderBy("snapshot_at")
    d = distinct_stats(stats)
    return d.select(
        "*",
        F.lag("snapshot_at").over(w).alias("previous_at"),
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in columns],
    )


def _delta(c: str) -> Column:
    cur, prev = F.col(c), F.col(f"prev_{c}")
    return F.when(cur < prev, cur).otherwise(cur - prev)


def counter_rates(stats: DataFrame) -> DataFrame:
    """Per table, later scrape and counter: the per-second rate since the
    previous scrape; a counter below its previous value restarted (a reset)
    and counts from zero. NULL when either value is NULL."""
    d = _with_previous(stats, COUNTERS).where(F.col("previous_at").isNotNull())
    secs = seconds_between(F.col("previous_at"), F.col("snapshot_at"))
    rates = F.array(
        *[F.struct(F.lit(c).alias("counter"), (_delta(c) / secs).cast("double").alias("rate")) for c in COUNTERS]
    )
    return d.select(*TABLE, "snapshot_at", F.inline(rates))


def latest_scrape(stats: DataFrame) -> DataFrame:
    """The newest scrape of every table, all columns as stored."""
    row = F.struct(*[F.col(c) for c in STATS_COLUMNS])
    latest = stats.groupBy(*TABLE).agg(F.max_by(row, F.col("snapshot_at")).alias("r"))
    return latest.select(*[F.col(f"r.{c}").alias(c) for c in STATS_COLUMNS])


def dead_tuples(stats: DataFrame) -> DataFrame:
    """Dead-row fraction and last maintenance per table from its latest scrape."""
    latest = latest_scrape(stats)
    total = F.col("n_live_tup") + F.col("n_dead_tup")
    return latest.select(
        *TABLE,
        "n_live_tup",
        "n_dead_tup",
        F.when(total != 0, F.col("n_dead_tup") / total).cast("double").alias("dead_fraction"),
        F.greatest("last_vacuum", "last_autovacuum").alias("last_maintained"),
    )


WRITE_COUNTERS = ("n_tup_ins", "n_tup_upd", "n_tup_del")


def busiest_tables(stats: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` tables by rows written (reset-aware deltas of inserts,
    updates and deletes summed over consecutive scrapes)."""
    d = _with_previous(stats, WRITE_COUNTERS)
    step = sum(F.coalesce(_delta(c), F.lit(0)) for c in WRITE_COUNTERS)
    writes = d.groupBy(*TABLE).agg(F.sum(F.when(F.col("previous_at").isNotNull(), step).otherwise(0)).alias("writes"))
    order = [F.col("writes").desc(), *[F.col(c).asc() for c in TABLE]]
    first = writes.orderBy(*order).limit(top)
    # At most ``top`` rows reach this window.
    return first.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *TABLE, F.col("writes").cast("long")
    )


def reset_events(stats: DataFrame) -> DataFrame:
    """Scrapes where some cumulative counter fell below its previous value."""
    d = _with_previous(stats, COUNTERS)
    fell = None
    for c in COUNTERS:
        f = F.coalesce(F.col(c) < F.col(f"prev_{c}"), F.lit(False))
        fell = f if fell is None else fell | f
    return d.where(F.col("previous_at").isNotNull() & fell).select(*TABLE, "snapshot_at", "previous_at")


def growth_daily(stats: DataFrame) -> DataFrame:
    """Per table and UTC day: live rows at the day's last scrape and the change
    from the previous calendar day's."""
    d = distinct_stats(stats)
    days = d.groupBy(*TABLE, utc_date(F.col("snapshot_at")).alias("day")).agg(
        F.max_by("n_live_tup", "snapshot_at").alias("last_live")
    )
    w = Window.partitionBy(*TABLE).orderBy("day")
    prev_day = F.lag("day").over(w)
    prev_live = F.lag("last_live").over(w)
    return days.select(
        *TABLE,
        "day",
        "last_live",
        F.when(prev_day == F.date_sub(F.col("day"), 1), F.col("last_live") - prev_live).alias("growth"),
    )


def failovers(status: DataFrame) -> DataFrame:
    """Scrapes where an instance switched between primary and replica."""
    d = status.select("instance", "in_recovery", "as_of", "last_replay").dropDuplicates()
    w = Window.partitionBy("instance").orderBy("as_of")
    prev = F.lag("in_recovery").over(w)
    return (
        d.select("instance", "as_of", "in_recovery", prev.alias("prev"))
        .where(F.col("prev").isNotNull() & (F.col("prev") != F.col("in_recovery")))
        .select("instance", "as_of", F.when(F.col("in_recovery"), "replica").otherwise("primary").alias("became"))
    )


def _label_value(c: str) -> Column:
    escaped = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.col(c), r"\\", r"\\\\"), '"', r'\\"'), "\n", r"\\n")
    return escaped


def format_sample_value(v: Column) -> Column:
    """The shortest fixed-point decimal that reads back as the same double; plain
    digits for whole values."""
    whole = (v == F.rint(v)) & (F.abs(v) < F.lit(9e18))
    shortest = None
    for digits in range(17, 0, -1):
        text = F.format_string(f"%.{digits}f", v)
        shortest = F.when(text.cast("double") == v, text).otherwise(
            shortest if shortest is not None else v.cast("string")
        )
    return F.when(whole, v.cast("long").cast("string")).otherwise(shortest)


def exposition(stats: DataFrame) -> DataFrame:
    """Exposition text lines of the latest scrape's non-NULL samples."""
    samples = metric_samples(latest_scrape(stats)).where(F.col("value").isNotNull())
    labels = F.concat(
        F.lit('{datname="'), _label_value("datname"),
        F.lit('",relname="'), _label_value("relname"),
        F.lit('",schemaname="'), _label_value("schemaname"),
        F.lit('"} '),
    )
    return samples.select(*TABLE, "metric", F.concat(F.col("metric"), labels, format_sample_value(F.col("value"))).alias("line"))


def daily_rollup(stats: DataFrame, status: DataFrame) -> DataFrame:
    """One row per metric series and UTC date: number, range, mean and last of its
    samples, and for counters how much they grew since the sample before the day's
    first. A counter below its previous value was reset and counts from zero.

    Growth is found on whole scrapes, before they are split into samples, so a
    nineteenth of the rows is sorted. A table has one row a scrape, so its window stays
    small however many tables there are."""
    scrapes = stats_report(distinct_stats(stats))
    earlier = Window.partitionBy(*TABLE).orderBy("snapshot_at", *COUNTERS).rowsBetween(Window.unboundedPreceding, -1)
    known = scrapes.select("*", *[F.last(c, ignorenulls=True).over(earlier).alias(f"prev_{c}") for c in COUNTERS])
    growth = {c: F.coalesce(_delta(c).cast("double"), F.lit(0.0)) for c in COUNTERS}
    tables = stats_samples(known, growth).withColumnRenamed("snapshot_at", "at").withColumn("instance", F.lit(None).cast("string"))
    lags = replica_lag_metrics(status).withColumnRenamed("as_of", "at")
    lags = lags.withColumns({c: F.lit(None).cast("string") for c in LABELS}).withColumn("growth", F.lit(None).cast("double"))
    return _by_day(tables).unionByName(_by_day(lags))


def _by_day(samples: DataFrame) -> DataFrame:
    """Samples with their ``growth`` summed up per series and UTC date."""
    return (
        samples.where("value is not null")
        .groupBy("metric", *LABELS, "instance", utc_date(F.col("at")).alias("day"), "kind")
        .agg(
            F.count("*").alias("samples"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.max_by("value", "at").alias("last_value"),
            F.sum("growth").alias("increase"),
        )
    )
