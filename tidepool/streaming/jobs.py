"""Structured Streaming jobs over the message topic.

Every job takes a streaming DataFrame of messages (Kafka layout, from
:meth:`tidepool.sources.topic.Topic.read_stream`), a sink location and a
checkpoint location, and returns the started query. The cleaning is the same
projection as the batch path (:mod:`tidepool.operators.clean`), applied to
the streaming DataFrame, so the micro-batch callbacks only write.

``trigger`` is passed to ``DataStreamWriter.trigger``; the default (None)
runs micro-batches continuously until the query is stopped, and
``{"availableNow": True}`` processes what is there and stops. After a stop,
starting the same job with the same checkpoint resumes after the last
committed batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.sources.lake import JSON_OPTIONS
from tidepool.functions.contract import with_reasons
from tidepool.functions.records import utf8_text
from tidepool.functions.timeparts import utc_date
from tidepool.operators.clean import clean_messages
from tidepool.plans.lake import landable
from tidepool.schema import KEY, SERVED_COLUMNS, VALUE_COLUMNS
from tidepool.streaming.sinks import JdbcTable, KeyedLog, SnapshotTable, write_attempt


def _start(writer, checkpoint: str, trigger: dict | None, path: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(path) if path else writer.start()


def snapshot_load(messages: DataFrame, snapshot: SnapshotTable | JdbcTable, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Clean each micro-batch and make it the whole snapshot table. An empty
    batch leaves the table as it is."""
    cleaned = clean_messages(messages, keep=()).select(*SERVED_COLUMNS)

    def replace(batch: DataFrame, epoch_id: int) -> None:
        if not batch.isEmpty():
            snapshot.replace(batch, epoch_id)

    return _start(cleaned.writeStream.foreachBatch(replace), checkpoint, trigger)


def keyed_upsert(
    messages: DataFrame, table: KeyedLog, quarantine: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Upsert cleaned messages into the keyed table: per key, the message with
    the greatest (timestamp, partition, offset) wins over the whole stream,
    whatever the batch boundaries; a late message never replaces a newer one.
    Keyless rows go to ``quarantine``, one folder per epoch (read them with
    :func:`tidepool.streaming.sinks.committed_epochs`)."""
    cleaned = clean_messages(messages, keep=("timestamp", "partition", "offset"))

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        write_attempt(batch.where(F.col(KEY).isNull()), quarantine, epoch_id)
        order = F.struct("timestamp", "partition", "offset")
        best = (
            batch.where(F.col(KEY).isNotNull())
            .groupBy(KEY)
            .agg(F.max_by(F.struct(*[F.col(c) for c in VALUE_COLUMNS]), order).alias("v"), F.max(order).alias("o"))
            .select(KEY, *[F.col(f"v.{c}").alias(c) for c in VALUE_COLUMNS], "o")
        )
        table.write(best, F.col("o"), epoch_id)

    return _start(cleaned.writeStream.foreachBatch(upsert), checkpoint, trigger)


def live_layer(
    messages: DataFrame, since: dt.datetime, table: KeyedLog, quarantine: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the newest row of every pin among messages stamped at or after ``since``,
    the moment up to which the batch load has read. With the serving table it makes
    the merged view (:func:`tidepool.plans.served.merged_view`). After a later batch
    load, start it anew with that load's moment, a new table and a new checkpoint."""
    return keyed_upsert(messages.where(F.col("timestamp") >= F.lit(since)), table, quarantine, checkpoint, trigger)


def append_history(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every cleaned message, with its partition, offset and timestamp,
    to a history table. The file sink commits each batch in its metadata log,
    so a replayed batch is written once and readers never see partial
    batches; empty batches write nothing."""
    cleaned = clean_messages(messages, keep=("partition", "offset", "timestamp"))
    return _start(cleaned.writeStream.format("parquet").outputMode("append"), checkpoint, trigger, path)


def lake_archive(
    messages: DataFrame, archive: str, rejects: str, checkpoint: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Land every message that is one JSON object as one line of JSON, in a
    folder per UTC date of its own timestamp (late messages included); other
    messages go to ``rejects``. Two exactly-once file sinks on one source."""
    assessed = landable(messages).withColumn("date", utc_date(F.col("timestamp")))
    landed = assessed.where("landed").select("date", "partition", "offset", "timestamp", "body")
    rejected = assessed.where(~F.col("landed")).select("date", "partition", "offset", "timestamp", "rejected_value")
    cp = checkpoint.rstrip("/")
    q1 = _start(landed.writeStream.format("json").options(**JSON_OPTIONS).partitionBy("date"), f"{cp}/archive", trigger, archive)
    q2 = _start(rejected.writeStream.format("parquet").partitionBy("date"), f"{cp}/rejects", trigger, rejects)
    return [q1, q2]


def dedup_retries(messages: DataFrame, first: KeyedLog, archive: str, checkpoint: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Find, for every distinct value, its earliest message by (timestamp,
    partition, offset). :func:`without_retries` reads the result.

    The state (checkpointed, so it survives restarts) and the table ``first``
    hold a digest and a position per value; the messages themselves are appended
    to ``archive``. Each batch emits the digests it changed (update mode) and
    the sink replaces them, the later epoch winning.
    """
    cp = checkpoint.rstrip("/")
    earliest = (
        messages.where(F.col("value").isNotNull())
        .groupBy(F.sha2("value", 256).alias("digest"))
        .agg(F.min(F.struct("timestamp", "partition", "offset")).alias("o"))
        .select("digest", "o.partition", "o.offset")
    )

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        if not batch.isEmpty():
            first.write(batch, F.lit(epoch_id), epoch_id)

    q1 = _start(earliest.writeStream.outputMode("update").foreachBatch(upsert), f"{cp}/first", trigger)
    rows = messages.select("partition", "offset", "timestamp", utf8_text(F.col("value")).alias("value"))
    q2 = _start(rows.writeStream.format("parquet"), f"{cp}/archive", trigger, archive)
    return [q1, q2]


def without_retries(archive: DataFrame, first: DataFrame | None) -> DataFrame:
    """The archived messages without those whose value repeats an earlier one;
    messages with a NULL value all stay. A message read twice counts once."""
    nulls = archive.where(F.col("value").isNull())
    if first is None:
        return nulls
    position = ["partition", "offset"]
    kept = archive.where(F.col("value").isNotNull()).join(first.select(*position), position, "left_semi")
    return kept.dropDuplicates(position).unionByName(nulls)


def validate_quarantine(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Check every message against the strict record contract and write the
    failing ones, with their reasons, to a quarantine table (exactly-once
    file sink). A NULL value is malformed."""
    assessed = with_reasons(messages.select("partition", "offset", "value"), utf8_text(F.col("value")))
    failing = assessed.select("partition", "offset", "reasons").where(F.size("reasons") > 0)
    return _start(failing.writeStream.format("parquet"), checkpoint, trigger, path)


def window_counts(
    messages: DataFrame,
    table: KeyedLog,
    checkpoint: str,
    trigger: dict | None = None,
    window: str = "10 minutes",
    watermark: str | None = None,
) -> StreamingQuery:
    """Messages per tumbling event-time window (aligned to 00:00 UTC) and
    cleaned category.

    Without ``watermark`` every message counts however late, and window state
    is kept for the whole stream. With it, messages later than the watermark
    are dropped and finished windows leave the state, which bounds it. Each
    batch emits the windows it changed (update mode); the sink replaces them,
    the later epoch winning.
    """
    cleaned = clean_messages(messages, keep=("timestamp",))
    if watermark:
        cleaned = cleaned.withWatermark("timestamp", watermark)
    counts = (
        cleaned.groupBy(F.window("timestamp", window).alias("w"), "category")
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(F.col("w.start").alias("window_start"), "category", "messages")
    )

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        if not batch.isEmpty():
            table.write(batch, F.lit(epoch_id), epoch_id)

    return _start(counts.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, trigger)
