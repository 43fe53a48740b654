"""Operators over cleaned (or parsed) pin records.

Input rows carry the eleven served columns plus the message position
(``timestamp``, ``partition``, ``offset``). Keyed results use aggregates with
map-side partial aggregation (``max_by``, ``count``), never a per-key window,
so a pin key carrying a large share of the topic does not become one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.timeparts import utc_date
from tidepool.operators.clean import clean_messages
from tidepool.operators.sequence import in_even_blocks, with_neighbors
from tidepool.operators.topic import ARRIVAL_ORDER
from tidepool.schema import KEY, MARKER_HOME, MARKERS, SERVED_COLUMNS, SERVED_STRING_COLUMNS, VALUE_COLUMNS


def _order():
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])


def _values():
    return F.struct(*[F.col(c) for c in VALUE_COLUMNS])


def keyed(records: DataFrame) -> DataFrame:
    """Rows with a key; keyless rows are quarantined by the callers."""
    return records.where(F.col(KEY).isNotNull())


def latest_per_key(records: DataFrame) -> DataFrame:
    """Newest row per ``id_index`` by timestamp, partition, offset; served
    columns. NULL keys are left out."""
    latest = keyed(records).groupBy(KEY).agg(F.max_by(_values(), _order()).alias("v"))
    return latest.select(KEY, *[F.col("v")[c].alias(c) for c in VALUE_COLUMNS])


def new_pins_per_day(records: DataFrame) -> DataFrame:
    """Pins counted once, on the UTC date and under the category of their
    first message."""
    first = keyed(records).groupBy(KEY).agg(
        F.min(F.struct(*[F.col(c) for c in ARRIVAL_ORDER], F.col("category"))).alias("f")
    )
    return first.groupBy(
        utc_date(F.col("f.timestamp")).alias("day"), F.col("f.category").alias("category")
    ).agg(F.count(F.lit(1)).alias("new_pins"))


def tag_trends(messages: DataFrame) -> DataFrame:
    """Pins that carry each tag per UTC day, beside the tag's average over the seven
    calendar days before (days without the tag count 0; NULL in the topic's first
    seven days). ``messages`` are in Kafka layout.

    Pins are counted once a day and tag before anything is compared, so the window
    sees one row per tag and day, however often a tag is used."""
    first_day = messages.agg(utc_date(F.min("timestamp"))).first()[0]
    tags = clean_messages(messages, keep=("timestamp",)).where(F.col(KEY).isNotNull()).select(
        utc_date(F.col("timestamp")).alias("day"), KEY, F.explode(F.split("tag_list", ",")).alias("tag")
    )
    pins = tags.withColumn("tag", F.trim("tag")).where("tag != ''").distinct().groupBy("day", "tag").agg(F.count("*").alias("pins"))
    week_before = Window.partitionBy("tag").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    average = F.coalesce(F.sum("pins").over(week_before), F.lit(0)) / F.lit(7.0)
    return pins.withColumn("prior_avg", F.when(F.date_diff("day", F.lit(first_day)) >= 7, average))


def follower_growth(records: DataFrame) -> DataFrame:
    """Followers of each pin at the end of every UTC day that has a readable count
    (``950``, ``12k``, ``3M``), and the change since the last such day before.

    Days are reduced to one row per pin first, so the window holds days, not messages."""
    count = F.col("follower_count")
    unit = F.when(count.endswith("k"), 1_000).when(count.endswith("M"), 1_000_000).otherwise(1)
    digits = F.when(count.rlike(r"^[0-9]+[kM]?\z"), F.regexp_extract(count, "^0*([0-9]+)", 1)).try_cast("decimal(20,0)")
    readable = keyed(records).withColumn("followers", (digits * unit).try_cast("bigint")).where("followers is not null")
    days = readable.groupBy(KEY, utc_date(F.col("timestamp")).alias("day")).agg(F.max_by("followers", _order()).alias("followers"))
    return days.withColumn("change", F.col("followers") - F.lag("followers").over(Window.partitionBy(KEY).orderBy("day")))


def duplicate_key_versions(records: DataFrame) -> DataFrame:
    """Keys held by two or more messages: messages, distinct versions of the
    ten value columns (NULL equal to NULL), first and last timestamp."""
    return (
        keyed(records)
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct(_values()).alias("versions"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .where(F.col("messages") >= 2)
    )


def unique_id_conflicts(records: DataFrame) -> DataFrame:
    """unique_id values attached to more than one pin key."""
    return (
        records.where(F.col("unique_id").isNotNull() & F.col(KEY).isNotNull())
        .groupBy("unique_id")
        .agg(
            F.count_distinct(KEY).alias("keys"),
            F.min(KEY).alias("min_id_index"),
            F.max(KEY).alias("max_id_index"),
            F.count(F.lit(1)).alias("messages"),
        )
        .where(F.col("keys") >= 2)
    )


def null_profile(parsed: DataFrame) -> DataFrame:
    """Per served column: NULLs after cleaning, empty strings, and values that
    were a placeholder before cleaning. ``parsed`` holds the fields before
    placeholders are nulled. One pass, then eleven rows."""
    aggs = []
    for c in SERVED_COLUMNS:
        col = F.col(c)
        if c in SERVED_STRING_COLUMNS:
            is_marker = col.isin(*MARKERS)
            aggs += [
                F.count(F.when(col.isNull() | is_marker, 1)).alias(f"{c}__null"),
                F.count(F.when(col == "", 1)).alias(f"{c}__empty"),
                F.count(F.when(is_marker, 1)).alias(f"{c}__marker"),
            ]
        else:
            aggs += [
                F.count(F.when(col.isNull(), 1)).alias(f"{c}__null"),
                F.lit(0).cast("long").alias(f"{c}__empty"),
                F.lit(0).cast("long").alias(f"{c}__marker"),
            ]
    wide = parsed.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__null").alias("null_rows"),
                F.col(f"{c}__empty").alias("empty_rows"),
                F.col(f"{c}__marker").alias("marker_rows"),
            )
            for c in SERVED_COLUMNS
        ]
    )
    return wide.select(F.inline(rows))


def marker_placement(parsed: DataFrame) -> DataFrame:
    """Where each placeholder occurs, per column, flagging columns other than
    the one it was meant for. One pass of conditional counts."""
    pairs = [(m, c) for m in MARKERS for c in SERVED_STRING_COLUMNS]
    wide = parsed.agg(*[F.count(F.when(F.col(c) == m, 1)).alias(f"p{i}") for i, (m, c) in enumerate(pairs)])
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("marker"),
                F.lit(c).alias("column_name"),
                F.col(f"p{i}").alias("rows"),
                F.lit(MARKER_HOME[m] == c).alias("expected"),
            )
            for i, (m, c) in enumerate(pairs)
        ]
    )
    return wide.select(F.inline(rows)).where(F.col("rows") > 0)


# Characters counted as white space when a value is trimmed: the Unicode
# white space characters plus the ASCII separators, as Python's str.strip().
WHITE_SPACE = (
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def near_miss_markers(parsed: DataFrame, min_prefix: int = 10) -> DataFrame:
    """Values that are not exactly a placeholder but, trimmed and lower-cased,
    equal one or are a prefix of one at least ``min_prefix`` characters long.

    The test runs on the wide row and only matching (column, value) pairs are
    exploded; values longer than the longest placeholder after trimming are
    ruled out by length before any case folding."""
    longest = max(len(m) for m in MARKERS)
    lowered = [m.lower() for m in MARKERS]

    def looks_like(c):
        trimmed = F.trim(F.col(c), F.lit(WHITE_SPACE))
        folded = F.lower(trimmed)
        cond = None
        for lm in lowered:
            x = (folded == F.lit(lm)) | (
                F.startswith(F.lit(lm), folded) & (F.char_length(folded) >= min_prefix)
            )
            cond = x if cond is None else cond | x
        return (
            F.col(c).isNotNull()
            & ~F.col(c).isin(*MARKERS)
            & (F.char_length(trimmed) <= longest)
            & cond
        )

    hits = F.array(
        *[
            F.when(looks_like(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
            for c in SERVED_STRING_COLUMNS
        ]
    )
    return (
        parsed.select(F.explode(F.array_compact(hits)).alias("cv"))
        .select("cv.column_name", "cv.value")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def hot_keys(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys with more than ``share`` of all messages (NULL keys count in the
    total). Exact: one grouped count, partial on the map side."""
    total = records.agg(F.count(F.lit(1))).scalar()
    counts = keyed(records).groupBy(KEY).agg(F.count(F.lit(1)).alias("messages"))
    return counts.where(F.col("messages") > F.lit(share) * total).select(
        KEY, "messages", (F.col("messages") / total).cast("double").alias("share")
    )


def approx_hot_keys(records: DataFrame, share: float = 0.01, tracked: int = 10_000, groups: int = 1024) -> DataFrame:
    """Heavy keys in one pass with bounded memory per task.

    Each sketch tracks ``tracked`` keys and overstates a count by at most
    0.03% of all rows, so every key above ``share`` is returned and none more
    than that below it. Sketches of the tasks are first merged in ``groups``
    groups, so the last step merges a fixed number of them however many tasks
    read the topic.
    """
    sketch = F.expr(f"approx_top_k_accumulate({KEY}, {tracked}) FILTER (WHERE {KEY} IS NOT NULL)")
    group = F.pmod(F.spark_partition_id(), F.lit(groups))
    merged = (
        records.select(KEY, group.alias("g"))
        .groupBy("g")
        .agg(sketch.alias("s"), F.count(F.lit(1)).alias("n"))
        .groupBy(F.lit(1))
        .agg(F.expr(f"approx_top_k_combine(s, {tracked})").alias("s"), F.sum("n").alias("total"))
    )
    top = merged.select("total", F.inline(F.expr(f"approx_top_k_estimate(s, {int(2 / share)})")).alias("item", "count"))
    return top.where(F.col("count") > F.lit(share) * F.col("total")).select(
        F.col("item").alias(KEY), F.col("count").cast("double").alias("messages_est")
    )


def approx_distinct_per_category(records: DataFrame, rsd: float = 0.0075) -> DataFrame:
    """Approximate distinct non-NULL keys per category (HyperLogLog++).

    ``rsd`` 0.0075 gives 2^15 registers per group: a standard error near
    0.6%, so a 2% bound holds at about 3.5 standard errors, with a fixed
    32 KB register array per group and task whatever the data size."""
    return records.groupBy("category").agg(
        F.approx_count_distinct(KEY, rsd).cast("double").alias("pins_est")
    )


def changed_columns(left: str, right: str):
    """Names of the value columns that differ (NULL equal to NULL) between two
    structs of served values, in served order."""
    diffs = [F.when(~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")), F.lit(c)) for c in VALUE_COLUMNS]
    return F.array_compact(F.array(*diffs))


def staleness(served: DataFrame, records: DataFrame) -> DataFrame:
    """Served rows that differ from the newest topic version of their key."""
    newest = keyed(records).groupBy(KEY).agg(F.max_by(_values(), _order()).alias("t"))
    cur = served.select(F.col(KEY).cast("int").alias(KEY), _values().alias("s"))
    joined = cur.join(newest, KEY)
    return joined.select(KEY, changed_columns("s", "t").alias("changed_columns")).where(
        F.size("changed_columns") > 0
    )


def version_history(records: DataFrame) -> DataFrame:
    """Every version of every pin: a version starts at a key's first message
    and wherever the ten value columns change from the previous message.

    Neighbours are found within even ranges of the ordered rows and stitched
    across their borders, so the work for a very busy key, even one busy within
    a single hour, is spread over many tasks. Versions are compared by digest.
    """
    order = list(ARRIVAL_ORDER)
    digest = F.sha2(F.to_json(_values(), {"ignoreNullFields": "false"}), 256)
    rows = in_even_blocks(keyed(records).select(KEY, *order, *VALUE_COLUMNS, digest.alias("digest")), [KEY, *order])
    rows = with_neighbors(rows, [KEY], order, "block", "digest", prev_name="prev", position_name="pos", count_name="total")
    starts = rows.where(F.col("prev").isNull() | (F.col("prev.v") != F.col("digest"))).drop("prev", "digest")
    starts = starts.withColumn("start", F.struct(F.col("timestamp").alias("ts"), F.col("pos").alias("pos")))
    # Same block column: this scan reuses the first one's partitioning.
    starts = with_neighbors(starts, [KEY], order, "block", "start", next_name="next", position_name="version")
    return starts.select(
        KEY,
        F.col("version").cast("int").alias("version"),
        F.col("timestamp").alias("valid_from"),
        F.col("next.v.ts").alias("valid_to"),
        (F.coalesce(F.col("next.v.pos"), F.col("total") + 1) - F.col("pos")).cast("long").alias("messages"),
        *VALUE_COLUMNS,
    )
