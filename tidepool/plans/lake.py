"""Lake jobs: landing the topic, the daily keyed load, rebuilds, incremental
loads, compaction, and lake reports.

Jobs that write take locations as arguments. Reports and the ``*_tables``
functions take ``(spark, tables_root)`` and read ``lake_objects`` (landed
objects with ``object_key, run_id, landed_at, body``) and ``served_pins``
(the keyed table before a load).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.records import utf8_text, with_single_object
from tidepool.operators import lake as lake_ops
from tidepool.operators.clean import clean_messages
from tidepool.sources import fs
from tidepool.sources.keyed import CassandraTable, VersionedTable
from tidepool.sources.lake import finished_runs, read_lake, read_object_files, write_run, write_runs
from tidepool.session import fresh_dir, stored
from tidepool.sources.tables import read_table, table_path
from tidepool.sources.topic import Topic
from tidepool.schema import KEY


# ---------------------------------------------------------------- landing

def landable(messages: DataFrame) -> DataFrame:
    """Messages split into landed records (``body`` set) and rejects: the body
    is the value as one line of text when it is one JSON object with unique
    names. Line breaks can only sit between JSON tokens (inside strings they
    are escaped), so folding them into spaces keeps the object intact."""
    rows = messages.select("partition", "offset", "timestamp", "value")
    text, ok = F.col("_text"), F.col("landed")
    return with_single_object(rows, utf8_text(F.col("value")), "landed").select(
        "partition",
        "offset",
        "timestamp",
        F.when(ok, F.regexp_replace(text, r"[\r\n]+", " ")).alias("body"),
        F.when(~ok | text.isNull(), text).alias("rejected_value"),
        "landed",
    )


def land_topic(
    spark: SparkSession,
    topic: Topic,
    lake_root: str,
    rejects_root: str,
    run_id: str | None = None,
) -> str:
    """Replay the whole topic (a bounded read from the earliest offsets) and
    land every message that is one JSON object into a new run folder, many
    records per file; other messages go to the rejects folder of the run.
    Earlier runs are never overwritten. Returns the run id."""
    run_id = run_id or f"run-{dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H-%M-%SZ}-{uuid.uuid4().hex[:6]}"
    assessed = landable(topic.read(spark)).persist()
    try:
        landed = assessed.where("landed").select(
            F.format_string("%s/%d/%d", F.lit(run_id), F.col("partition"), F.col("offset")).alias("object_key"),
            F.current_timestamp().alias("landed_at"),
            "body",
            "partition",
            "offset",
            "timestamp",
        )
        write_run(landed, lake_root, run_id)
        rejected = assessed.where(~F.col("landed")).select("partition", "offset", "timestamp", "rejected_value")
        rejected.write.mode("errorifexists").parquet(f"{rejects_root.rstrip('/')}/run_id={run_id}")
    finally:
        assessed.unpersist()
    return run_id


def landed_records(spark: SparkSession, lake_root: str) -> DataFrame:
    """What landing runs wrote: partition, offset, timestamp and body."""
    return read_lake(spark, lake_root).select("partition", "offset", "timestamp", "body")


# ---------------------------------------------------------------- keyed loads

def new_folder(root: str) -> str:
    """An unused folder under ``root``, named by the time of the load."""
    return f"{root.rstrip('/')}/load-{dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H-%M-%SZ}-{uuid.uuid4().hex[:6]}"


def run_daily_load(
    spark: SparkSession,
    lake_root: str,
    table_path: str,
    quarantine_root: str,
    runs: list[str] | None = None,
) -> int:
    """The daily batch load: read the lake (fixed schema, only the given run
    folders when ``runs`` is set), clean every object, quarantine unparsable
    and keyless ones, and upsert the rest into the keyed table as a new
    version. Running it again on the same lake gives the same table; each load
    writes its rejects to a new folder under ``quarantine_root``.
    Returns the committed table version."""
    lake = read_lake(spark, lake_root)
    if runs is not None:
        lake = lake.where(F.col("run_id").isin(*runs))
    table = VersionedTable(spark, table_path)
    assessed = lake_ops.assessed_objects(lake).persist()
    try:
        assessed.where(F.col("reason").isNotNull()).select("object_key", "run_id", "reason").write.mode(
            "errorifexists"
        ).parquet(new_folder(quarantine_root))
        cands = assessed.where(F.col("reason").isNull()).drop("reason")
        return table.commit(lake_ops.upsert(table.read(), cands))
    finally:
        assessed.unpersist()


def run_plain_load(spark: SparkSession, lake_root: str, table: VersionedTable | CassandraTable, quarantine_root: str) -> int | None:
    """Load a lake of plain JSON files, one record each, into a keyed table.

    Nothing but the files is there, so versions of a pin are ordered by the name of
    their run folder and, within a run, by file number. Files that hold no single
    record or no key are listed with path and reason in a new folder under
    ``quarantine_root``. Loading again changes nothing. Returns what the table's
    upsert returns: the new version of a table of files."""
    lake = read_object_files(spark, lake_root)
    assessed = stored(lake_ops.assessed_objects(lake, keep=("object_key", "run_id", "number")), "assessed-files")
    assessed.where("reason is not null").select("object_key", "run_id", "reason").write.mode("errorifexists").parquet(new_folder(quarantine_root))
    order = ("run_id", "number", "object_key")
    return table.upsert(stored(lake_ops.winners(assessed.where("reason is null"), order), "winners"))


def prune_lake(spark: SparkSession, lake_root: str, pruned_root: str) -> str:
    """Copy a lake without landings that only repeat what their pin had before. Any
    rebuild gives the same table from the copy. The lake itself is only read, so it
    stays in use until the copy is complete. Returns the new location."""
    write_runs(lake_ops.prune_repeats(read_lake(spark, lake_root)), pruned_root)
    return pruned_root


def run_full_rebuild(spark: SparkSession, lake_root: str, table_path: str, quarantine_root: str) -> int:
    """Rebuild the keyed table from the whole lake, starting empty. The new
    version becomes visible only once completely written."""
    lake = read_lake(spark, lake_root)
    assessed = lake_ops.assessed_objects(lake).persist()
    try:
        assessed.where(F.col("reason").isNotNull()).select("object_key", "run_id", "reason").write.mode(
            "errorifexists"
        ).parquet(new_folder(quarantine_root))
        cands = assessed.where(F.col("reason").isNull()).drop("reason")
        return VersionedTable(spark, table_path).commit(lake_ops.winners(cands))
    finally:
        assessed.unpersist()



def run_incremental_load(
    spark: SparkSession, lake_root: str, table_path: str, quarantine_root: str, ledger_path: str
) -> list[str]:
    """Upsert only lake runs not loaded before; a run that is still being landed
    waits for a later load. Loaded run ids are kept in a
    ledger (one small file per load, written after the table version); a
    restarted or repeated load finds nothing new and changes nothing.
    Returns the runs loaded now."""
    seen = set()
    if fs.exists(spark, ledger_path):
        ledger = spark.read.schema("run_id string").option("recursiveFileLookup", "true").parquet(ledger_path)
        seen = {r["run_id"] for r in ledger.collect()}
    new = sorted(set(finished_runs(spark, lake_root)) - seen)
    if not new:
        return []
    run_daily_load(spark, lake_root, table_path, quarantine_root, runs=new)
    spark.createDataFrame([(r,) for r in new], "run_id string").write.parquet(
        f"{ledger_path.rstrip('/')}/load-{uuid.uuid4().hex[:12]}"
    )
    return new


def compact(spark: SparkSession, objects: DataFrame, lake_root: str, max_records_per_file: int = 1_000_000) -> str:
    """Rewrite one-record-per-object input into large JSON Lines files, one
    folder per run, keeping object_key, landed_at and body unchanged. The
    output goes to a fresh folder; the source is not touched."""
    write_runs(objects.select("object_key", "run_id", "landed_at", "body"), lake_root, max_records_per_file)
    return lake_root


# ---------------------------------------------------------------- reports over the tables

def _lake(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lake_objects")


def _served(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "served_pins")


def served_after_load(spark: SparkSession, root: str) -> DataFrame:
    """The served table after the daily load of every landed object."""
    return lake_ops.upsert(_served(spark, root), lake_ops.candidates(_lake(spark, root)))


def conform_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lake objects the daily load cannot serve, with the reason (malformed, no_key, bad_key)."""
    return lake_ops.conform_rejects(_lake(spark, root))


def full_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """The keyed table rebuilt from the whole lake, starting empty."""
    return lake_ops.winners(lake_ops.candidates(_lake(spark, root)))


def incremental_after(spark: SparkSession, root: str, last_loaded: str = "2026-11-20") -> DataFrame:
    """Served table after loading only runs dated after ``last_loaded``."""
    lake = _lake(spark, root).where(F.substring("run_id", 5, 10) > F.lit(last_loaded))
    return lake_ops.upsert(_served(spark, root), lake_ops.candidates(lake))


def compaction_run(spark: SparkSession, root: str) -> DataFrame:
    """Compact the landed objects into a fresh lake folder (under the
    session's checkpoint root) and read the compacted lake back."""
    out = fresh_dir(spark, "lake-compacted")
    compact(spark, read_table(spark, root, "lake_objects"), out)
    return read_lake(spark, out).select("object_key", "run_id", "landed_at", "body")


def landing_run(spark: SparkSession, root: str) -> DataFrame:
    """Land the whole topic (the pin_messages table read as a file-backed
    topic) as a new run into a fresh lake folder, and read the landed
    records back."""
    topic = Topic("pin_events", path=table_path(root, "pin_messages"))
    lake_root, rejects = fresh_dir(spark, "lake"), fresh_dir(spark, "lake-rejects")
    land_topic(spark, topic, lake_root, rejects)
    return landed_records(spark, lake_root)


def pruned_objects(spark: SparkSession, root: str) -> DataFrame:
    """The landed objects without repeats of a pin's previous landing, written to a
    new lake (under the session's checkpoint root) and read back."""
    out = fresh_dir(spark, "lake-pruned")
    write_runs(lake_ops.prune_repeats(_lake(spark, root)), out)
    return read_lake(spark, out).select("object_key", "run_id", "landed_at", "body")


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Top-level field inventory of the lake with JSON type counts, against the contract."""
    return lake_ops.schema_drift(_lake(spark, root))


def quarantine_malformed(lake: DataFrame, rejects_path: str) -> None:
    """Write every object whose body is not one JSON object, with its body
    and the reason, to a rejects folder (one folder per run)."""
    reasons = lake.select("object_key", "run_id", "landed_at", "body", lake_ops.body_problem(F.col("body")).alias("reason"))
    reasons.where(F.col("reason").isNotNull()).write.mode("errorifexists").partitionBy("run_id").parquet(rejects_path)


def malformed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine malformed objects into a fresh rejects folder and list them."""
    rejects = fresh_dir(spark, "lake-malformed")
    quarantine_malformed(_lake(spark, root), rejects)
    return spark.read.schema("object_key string, reason string, run_id string").parquet(rejects).select("object_key", "run_id", "reason")


def run_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per landing run: objects, bytes, distinct and malformed bodies, landing time range."""
    return lake_ops.run_inventory(_lake(spark, root))


def duplicate_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Bodies landed more than once, with copies, runs and the first object holding them."""
    return lake_ops.duplicate_bodies(_lake(spark, root))


def change_log(spark: SparkSession, root: str) -> DataFrame:
    """Per key touched by the daily load: insert, update (with changed columns) or unchanged."""
    return lake_ops.change_log(_served(spark, root), lake_ops.candidates(_lake(spark, root)))


def preview(spark: SparkSession, root: str) -> DataFrame:
    """The first 20 cleaned lake records by id_index, as shown before a load writes."""
    return lake_ops.preview(_lake(spark, root))


def topic_lake_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Pin keys seen on only one side of topic and lake, with their row count
    on that side. Each side is reduced to one row per key before the join."""
    topic_keys = (
        clean_messages(read_table(spark, root, "pin_messages"), keep=())
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("t"))
    )
    lake_obj = _lake(spark, root)
    lake_keys = (
        lake_ops.assessed_objects(lake_obj, keep=())
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("l"))
    )
    j = topic_keys.join(lake_keys, KEY, "full_outer").where(F.col("t").isNull() | F.col("l").isNull())
    return j.select(
        KEY,
        F.col("t").isNotNull().alias("in_topic"),
        F.col("l").isNotNull().alias("in_lake"),
        F.coalesce("t", "l").alias("rows"),
    )


