"""Run one report over a folder of tables and print or save the result.

    python -m tidepool REPORT TABLES_ROOT [--out PATH] [--rows N]

``--out`` writes the result as parquet to a new folder (it must not exist);
otherwise the first ``--rows`` rows are shown. ``python -m tidepool --list``
lists the reports.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys

from tidepool.plans import classifier, intake, lake, landing, monitoring, served, topic, upkeep
from tidepool.sources.buckets import BucketedTable
from tidepool.sources.keyed import CassandraTable, VersionedTable
from tidepool.sources.topic import Topic
from tidepool.streaming import jobs
from tidepool.streaming.sinks import JdbcTable, SnapshotTable

REPORTS = {
    "clean_records": topic.clean_records,
    "topic_partition_summary": topic.partition_summary,
    "topic_hourly_throughput": topic.hourly_throughput,
    "late_message_report": topic.late_messages,
    "take_first_n": topic.first_messages,
    "topic_range_replay": topic.range_replay,
    "approx_message_size_quantiles": topic.size_quantiles,
    "served_as_of": topic.served_as_of,
    "new_pins_per_day": topic.new_pins_per_day,
    "served_staleness_report": topic.staleness,
    "duplicate_key_versions": topic.duplicate_key_versions,
    "unique_id_conflicts": topic.unique_id_conflicts,
    "null_profile_after_cleaning": topic.null_profile,
    "marker_misplacement_report": topic.marker_placement,
    "near_miss_markers": topic.near_miss_markers,
    "hot_key_detection": topic.hot_keys,
    "approx_hot_keys": topic.approx_hot_keys,
    "approx_distinct_pins_per_category": topic.approx_distinct_per_category,
    "pin_version_history": topic.version_history,
    "validate_contract": intake.validate_contract,
    "intake_validate_publish": intake.validate_and_publish,
    "reject_reason_summary": intake.reject_reasons,
    "intake_daily_volume": intake.intake_volume,
    "intake_retry_duplicates": intake.intake_retries,
    "served_after_load": lake.served_after_load,
    "conform_rejects": lake.conform_rejects,
    "lake_full_rebuild": lake.full_rebuild,
    "lake_compaction": lake.compaction_run,
    "topic_lake_landing": lake.landing_run,
    "lake_schema_drift": lake.schema_drift,
    "lake_malformed_quarantine": lake.malformed_quarantine,
    "lake_run_inventory": lake.run_inventory,
    "lake_duplicate_bodies": lake.duplicate_bodies,
    "upsert_change_log": lake.change_log,
    "preview_first_rows": lake.preview,
    "lake_prune_repeats": lake.pruned_objects,
    "intake_reject_repair": intake.reject_repair,
    "intake_delivery_audit": intake.delivery_audit,
    "tag_trends_daily": topic.tag_trends,
    "served_sql_by_media": served.served_sql_by_media,
    "topic_lake_reconcile": lake.topic_lake_reconcile,
    "served_sql": served.served_sql,
    "served_category_counts": served.served_category_counts,
    "served_media_mix": served.served_media_mix,
    "served_republish": served.served_republish,
    "served_null_profile": served.served_null_profile,
    "category_classifier": classifier.category_classifier,
    "table_stats_metrics": monitoring.table_stats_metrics,
    "replica_lag_metrics": monitoring.replica_lag_metrics,
    "replica_lag_quantiles": monitoring.replica_lag_quantiles,
    "table_stats_counter_rates": monitoring.counter_rates,
    "table_stats_latest": monitoring.latest_scrape,
    "dead_tuple_report": monitoring.dead_tuples,
    "busiest_tables_top10": monitoring.busiest_tables,
    "stats_reset_events": monitoring.reset_events,
    "table_growth_daily": monitoring.growth_daily,
    "failover_events": monitoring.failovers,
    "metrics_exposition": monitoring.exposition,
    "topic_resumed_landing": landing.resumed_landing,
    "served_catch_up": upkeep.catch_up,
    "served_pin_lookup": upkeep.pin_lookup,
    "lake_run_retraction": upkeep.run_retracted,
    "served_gap_fill": upkeep.gap_fill,
    "metrics_daily_rollup": monitoring.daily_rollup,
    "follower_growth_daily": topic.follower_growth,
}


# Jobs on given locations, with what each location is for.
JOBS = {
    "daily-load": (lake.run_daily_load, ["lake", "table", "rejects"]),
    "incremental-load": (lake.run_incremental_load, ["lake", "table", "rejects", "ledger"]),
    "full-rebuild": (lake.run_full_rebuild, ["lake", "table", "rejects"]),
    "plain-load": (lake.run_plain_load, ["lake", "table", "rejects"]),
    "prune-lake": (lake.prune_lake, ["lake", "pruned"]),
    "land-new": (landing.land_new, ["topic", "lake", "rejects", "positions"]),
    "catch-up": (upkeep.run_catch_up, ["lake", "table", "rejects"]),
}


STREAMS = {
    "stream-snapshot": "Replace a table by each batch of cleaned messages.",
    "stream-history": "Append every cleaned message to a table.",
    "stream-live": "Keep the newest row of every pin since a batch load.",
}


def run_job(name: str, argv: list[str]) -> int:
    """Run one load on the locations given and print what it returns."""
    job, places = JOBS[name]
    parser = argparse.ArgumentParser(prog=f"python -m tidepool {name}", description=job.__doc__)
    for place in places:
        parser.add_argument(place)
    if job is lake.run_plain_load:
        parser.add_argument("--keyspace", help="load into the Cassandra table of this keyspace")
        parser.add_argument("--host", default="127.0.0.1", help="a Cassandra host")
    if job is landing.land_new:
        parser.add_argument("--servers", help="Kafka bootstrap servers; without them the topic is a folder of message files")
    args = vars(parser.parse_args(argv))
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tidepool-{name}").getOrCreate()
    if job is landing.land_new:
        servers = args.pop("servers")
        args["topic"] = Topic(args["topic"], servers, None if servers else args["topic"])
    if job is upkeep.run_catch_up:
        args["table"] = BucketedTable(spark, args["table"])
    if job is lake.run_plain_load:
        keyspace, host = args.pop("keyspace"), args.pop("host")
        args["table"] = CassandraTable(keyspace, args["table"], host) if keyspace else VersionedTable(spark, args["table"])
    print(job(spark, *[args.pop(place) for place in places], **args))
    return 0


def run_stream(name: str, argv: list[str]) -> int:
    """Clean the messages of a topic as they arrive, until stopped."""
    parser = argparse.ArgumentParser(prog=f"python -m tidepool {name}", description=STREAMS[name])
    parser.add_argument("topic", help="topic name with --servers, otherwise a folder of message files")
    parser.add_argument("target", help="folder of the table, or a jdbc: address with --table")
    parser.add_argument("checkpoint", help="folder that remembers what was read")
    parser.add_argument("--servers", help="Kafka bootstrap servers")
    parser.add_argument("--table", help="relational table to replace")
    parser.add_argument("--user", help="user of the relational database")
    parser.add_argument("--password-variable", help="environment variable that holds the user's password")
    parser.add_argument("--since", type=dt.datetime.fromisoformat, help="moment of the batch load, with its offset from UTC")
    parser.add_argument("--quarantine", help="folder for messages without a key")
    parser.add_argument("--once", action="store_true", help="stop when all that is there has been read")
    args = parser.parse_args(argv)
    if args.target.startswith("jdbc:") and (name != "stream-snapshot" or not args.table):
        parser.error("a jdbc: address needs stream-snapshot and --table")
    if name == "stream-live" and not (args.since and args.since.tzinfo and args.quarantine):
        parser.error("stream-live needs --quarantine and --since with an offset, like 2026-01-31T08:00+00:00")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tidepool-{name}").getOrCreate()
    source = Topic(args.topic, args.servers, None if args.servers else args.topic)
    trigger = {"availableNow": True} if args.once else None
    messages = source.read_stream(spark, "earliest" if name == "stream-live" else "latest")
    if name == "stream-live":
        table = served.live_table(spark, args.target)
        query = jobs.live_layer(messages, args.since, table, args.quarantine, args.checkpoint, trigger)
    elif name == "stream-history":
        query = jobs.append_history(messages, args.target, args.checkpoint, trigger)
    else:
        login = {"user": args.user, "password": os.environ.get(args.password_variable or "")}
        login = {k: v for k, v in login.items() if v}
        table = JdbcTable(args.target, args.table, login) if args.table else SnapshotTable(spark, args.target)
        query = jobs.snapshot_load(messages, table, args.checkpoint, trigger)
    query.awaitTermination()
    return 0


def run_sql(argv: list[str]) -> int:
    """Run a statement over the served pins, named ``pins``."""
    parser = argparse.ArgumentParser(prog="python -m tidepool sql", description=run_sql.__doc__)
    parser.add_argument("statement")
    parser.add_argument("table", help="folder of the serving table")
    parser.add_argument("--live", help="table of stream-live, to see later messages too")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName("tidepool-sql").getOrCreate()
    pins = served.current_pins(spark, args.table, args.live) if args.live else VersionedTable(spark, args.table).read()
    pins.createOrReplaceTempView("pins")
    spark.sql(args.statement).show(args.rows, truncate=80)
    return 0


def main(argv: list[str] | None = None) -> int:
    """Parse arguments and run one report or job."""
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] in JOBS:
        return run_job(argv[0], argv[1:])
    if argv and argv[0] in STREAMS:
        return run_stream(argv[0], argv[1:])
    if argv and argv[0] == "sql":
        return run_sql(argv[1:])
    parser = argparse.ArgumentParser(prog="python -m tidepool", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?")
    parser.add_argument("tables_root", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.report:
        print("\n".join(sorted(REPORTS)))
        return 0
    if args.report not in REPORTS or not args.tables_root:
        parser.error("give a report name (see --list) and the tables folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tidepool-{args.report}").getOrCreate()
    df = REPORTS[args.report](spark, args.tables_root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
