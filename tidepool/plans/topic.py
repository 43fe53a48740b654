"""Reports over the message topic, each a function of (spark, tables_root).

``tables_root`` holds ``pin_messages.parquet`` (the topic in Kafka layout) and
the other tables; each report reads what it needs, and Spark prunes the rest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import pins, topic
from tidepool.operators.clean import clean_messages, parse_messages
from tidepool.sources.tables import read_table, table_path
from tidepool.sources.topic import Topic
from tidepool.operators.topic import ARRIVAL_ORDER


def messages(spark: SparkSession, root: str) -> DataFrame:
    """The topic table in Kafka layout."""
    return read_table(spark, root, "pin_messages")


def cleaned(spark: SparkSession, root: str, keep=ARRIVAL_ORDER) -> DataFrame:
    """Cleaned topic records with their message position."""
    return clean_messages(messages(spark, root), keep=keep)


def parsed(spark: SparkSession, root: str, keep=ARRIVAL_ORDER) -> DataFrame:
    """Topic records read with the cleaning rules, placeholders kept."""
    return parse_messages(messages(spark, root), keep=keep)


def clean_records(spark: SparkSession, root: str) -> DataFrame:
    """Every message cleaned, keyed by (partition, offset)."""
    return cleaned(spark, root, keep=("partition", "offset"))


def partition_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: message count, offset range and gaps, time range and payload bytes."""
    return topic.partition_summary(messages(spark, root))


def hourly_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour: messages, payload bytes, NULL payloads and payloads that are not one JSON object."""
    return topic.hourly_throughput(messages(spark, root))


def late_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages stamped earlier than some lower offset of their partition, with how late they are."""
    return topic.late_messages(messages(spark, root))


def first_messages(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` messages by timestamp, partition and offset, numbered from 0 (a landing sample)."""
    return topic.take_first_n(messages(spark, root), n)


def range_replay(spark: SparkSession, root: str, ranges=None) -> DataFrame:
    """Replay given per-partition offset ranges. Without ``ranges``, each
    partition is replayed from its first offset + 1000 to its first + 2000
    (one small aggregate, one row per topic partition, gives the starts)."""
    source = Topic("pin_events", path=table_path(root, "pin_messages"))
    if ranges is None:
        firsts = messages(spark, root).groupBy("partition").agg(F.min("offset").alias("m")).collect()
        ranges = {r["partition"]: (r["m"] + 1000, r["m"] + 2000) for r in firsts}
    return topic.replay_range(source.read(spark, ranges), ranges)


def size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50/p90/p99 payload size per partition, for capacity planning."""
    return topic.size_quantiles(messages(spark, root))


def served_as_of(spark: SparkSession, root: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """The keyed table as it would have stood at ``cutoff``, from the topic."""
    cutoff = cutoff or dt.datetime(2026, 11, 15, tzinfo=dt.timezone.utc)
    msgs = messages(spark, root).where(F.col("timestamp") <= F.lit(cutoff))
    return pins.latest_per_key(clean_messages(msgs, keep=ARRIVAL_ORDER))


def new_pins_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Pins first seen on the topic, counted per UTC day and category of their first message."""
    return pins.new_pins_per_day(cleaned(spark, root))


def staleness(spark: SparkSession, root: str) -> DataFrame:
    """Served rows that no longer match the newest topic version of their pin, with the changed columns."""
    return pins.staleness(read_table(spark, root, "served_pins"), cleaned(spark, root))


def duplicate_key_versions(spark: SparkSession, root: str) -> DataFrame:
    """Pin keys with several messages: message count, distinct versions, first and last time."""
    return pins.duplicate_key_versions(cleaned(spark, root))


def unique_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """unique_id values attached to more than one pin key."""
    return pins.unique_id_conflicts(cleaned(spark, root, keep=()))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per served column: NULLs after cleaning, empty strings and placeholders turned into NULL."""
    return pins.null_profile(parsed(spark, root, keep=()))


def marker_placement(spark: SparkSession, root: str) -> DataFrame:
    """Where each placeholder string occurs, by column, flagging unexpected columns."""
    return pins.marker_placement(parsed(spark, root, keep=()))


def near_miss_markers(spark: SparkSession, root: str) -> DataFrame:
    """Values resembling a placeholder that cleaning keeps (other case, spaces, truncation)."""
    return pins.near_miss_markers(parsed(spark, root, keep=()))


def hot_keys(spark: SparkSession, root: str) -> DataFrame:
    """Pin keys carrying more than 1% of all messages: the skew a keyed load must absorb."""
    return pins.hot_keys(cleaned(spark, root, keep=()))


def approx_hot_keys(spark: SparkSession, root: str) -> DataFrame:
    """Heavy pin keys estimated in one pass with bounded memory per task."""
    return pins.approx_hot_keys(cleaned(spark, root, keep=()))


def approx_distinct_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct pins per category (HyperLogLog++)."""
    return pins.approx_distinct_per_category(cleaned(spark, root, keep=()))


def version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every pin with its validity interval, which the keyed table cannot keep."""
    return pins.version_history(cleaned(spark, root))


def tag_trends(spark: SparkSession, root: str) -> DataFrame:
    """Pins per tag and UTC day, against the week before."""
    return pins.tag_trends(messages(spark, root))


def follower_growth(spark: SparkSession, root: str) -> DataFrame:
    """How each pin's follower count moves from day to day."""
    return pins.follower_growth(cleaned(spark, root))
