"""Operators over raw topic messages (Kafka layout), before any parsing.

All of them are declarative aggregates or filters, so Spark combines partial
aggregates on the map side, and filters on ``partition``/``offset`` reach the
parquet scan (or become Kafka offset ranges on a live topic).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.records import single_object, utf8_text
from tidepool.functions.timeparts import seconds_between, utc_hour
from tidepool.operators.sequence import in_even_blocks, offset_block, with_neighbors, with_prior_max

# Messages are ordered by producer time, then partition, then offset.
ARRIVAL_ORDER = ("timestamp", "partition", "offset")
HOUR_MICROS = 3_600_000_000


def _value_bytes():
    return F.coalesce(F.octet_length("value"), F.lit(0)).cast("long")


def partition_summary(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, offset range and gaps, time range, bytes."""
    return (
        messages.groupBy("partition")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("timestamp").alias("min_ts"),
            F.max("timestamp").alias("max_ts"),
            F.sum(_value_bytes()).alias("bytes"),
        )
        .select(
            "partition",
            "messages",
            "min_offset",
            "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("gaps"),
            "min_ts",
            "max_ts",
            F.col("bytes").cast("long").alias("bytes"),
        )
    )


def hourly_throughput(messages: DataFrame) -> DataFrame:
    """Per UTC hour with messages: count, bytes, NULL values and values that
    are not one JSON object with unique names."""
    text = utf8_text(F.col("value"))
    malformed = F.col("value").isNotNull() & ~single_object(text)
    return (
        messages.groupBy(utc_hour(F.col("timestamp")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum(_value_bytes()).cast("long").alias("bytes"),
            F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
            F.count(F.when(malformed, 1)).alias("malformed"),
        )
    )


def late_messages(messages: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Messages whose timestamp is earlier than that of some lower offset in
    the same partition, with how late they are in seconds.

    A topic partition can be very large, so the running maximum is computed
    per offset block and carried across blocks (see
    :mod:`tidepool.operators.sequence`).
    """
    d = messages.select("partition", "offset", "timestamp")
    d = with_prior_max(d, ["partition"], ["offset"], offset_block("offset", block_size), "timestamp", "prior_max")
    return d.where(F.col("timestamp") < F.col("prior_max")).select(
        "partition",
        "offset",
        "timestamp",
        seconds_between(F.col("timestamp"), F.col("prior_max")).alias("lateness_seconds"),
    )


def take_first_n(messages: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` messages by timestamp, partition and offset, numbered
    from 0. ``n`` larger than the topic gives every message.

    Counts per hour tell how far the topic must be read. These messages are
    numbered in even ranges, so a large ``n`` does not end in one task."""
    if n < 0:
        raise ValueError(f"n must not be negative, got {n}")
    hour = F.floor(F.unix_micros("timestamp") / F.lit(HOUR_MICROS))
    hours = messages.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    last = hours.withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < n).agg(F.max("hour")).first()[0]
    reached = F.col("timestamp").isNull()
    if last is not None:
        reached |= F.col("timestamp") < F.timestamp_micros(F.lit((last + 1) * HOUR_MICROS))
    first = messages.where(reached).select("partition", "offset", "timestamp", utf8_text(F.col("value")).alias("value"))
    numbered = with_neighbors(in_even_blocks(first, ARRIVAL_ORDER), [], ARRIVAL_ORDER, "block", "offset", position_name="n")
    return (
        numbered.where(F.col("n") <= n)
        .select((F.col("n") - 1).cast("int").alias("n"), "partition", "offset", "timestamp", "value")
        .orderBy("n")
    )


def in_offset_ranges(ranges: Mapping[int, tuple[int, int]]):
    """Predicate keeping offsets in ``[start, end)`` of the given partitions only."""
    cond = F.lit(False)
    for part, (start, end) in sorted(ranges.items()):
        cond = cond | (F.col("partition") == part) & (F.col("offset") >= start) & (F.col("offset") < end)
    return cond


def offset_range_filter(ranges: Mapping[int, tuple[int, int]]):
    """Predicate keeping offsets in ``[start, end)`` for partitions with a
    range, and everything in partitions without one."""
    unranged = F.lit(True)
    for part in sorted(ranges):  # a long NOT IN would not reach the scan
        unranged = unranged & (F.col("partition") != part)
    return in_offset_ranges(ranges) | unranged


def replay_range(messages: DataFrame, ranges: Mapping[int, tuple[int, int]]) -> DataFrame:
    """Bounded replay between per-partition offsets (start inclusive, end
    exclusive). The predicate is pushed into the scan."""
    return messages.where(offset_range_filter(ranges)).select(
        "partition",
        "offset",
        "timestamp",
        F.make_valid_utf8(utf8_text(F.col("value"))).alias("value"),
    )


def size_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of value byte length per partition; the
    rank error is at most ``1 / accuracy``."""
    q = F.percentile_approx(F.octet_length("value"), [0.5, 0.9, 0.99], accuracy)
    return (
        messages.where(F.col("value").isNotNull())
        .groupBy("partition")
        .agg(q.alias("q"))
        .select(
            "partition",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )
