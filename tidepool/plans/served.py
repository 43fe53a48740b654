"""Reports and exports over the keyed serving table after the daily load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.contract import encode_record
from tidepool.operators.pins import null_profile
from tidepool.plans.lake import served_after_load
from tidepool.schema import CONTRACT_FIELDS, KEY, VALUE_COLUMNS
from tidepool.session import fresh_dir
from tidepool.sources.keyed import VersionedTable
from tidepool.sources.topic import Topic
from tidepool.streaming.sinks import KeyedLog

# The analysts' standing question: how the served pins spread over
# categories, with distinct unique ids and downloads.
CATEGORY_OVERVIEW_SQL = """
SELECT category,
       count(*)                  AS pins,
       count(DISTINCT unique_id) AS unique_ids,
       sum(downloaded)           AS downloaded
FROM {served}
GROUP BY category
"""


# How many pins there are of each media type, by whether they were downloaded.
MEDIA_OVERVIEW_SQL = """
SELECT is_image_or_video, downloaded, count(*) AS pins
FROM {served}
GROUP BY is_image_or_video, downloaded
"""


def run_sql(spark: SparkSession, served: DataFrame, query: str = CATEGORY_OVERVIEW_SQL) -> DataFrame:
    """Run ad hoc SQL over the served table, referenced as ``{served}``.
    The DataFrame is bound as a parameter, so no view is left behind."""
    return spark.sql(query, served=served)


def merged_view(batch: DataFrame, live: DataFrame | None) -> DataFrame:
    """One row per pin from two layers: a pin that the stream has brought since the
    batch load takes that row whole (``layer`` is ``stream``), any other its batch
    row (``batch``). ``live`` is None before the first message.

    Only the keys of the stream layer meet the batch table, which streams through
    unshuffled while they are few enough to broadcast."""
    columns = [F.col(KEY).cast("int").alias(KEY), F.lit("batch").alias("layer"), *VALUE_COLUMNS]
    if live is None:
        return batch.select(*columns)
    columns[1] = F.lit("stream").alias("layer")
    return batch.join(live.select(KEY), KEY, "left_anti").select(KEY, F.lit("batch").alias("layer"), *VALUE_COLUMNS).unionByName(live.select(*columns))


def current_pins(spark: SparkSession, table_path: str, live_path: str) -> DataFrame:
    """The merged view over a stored serving table and the table that the stream
    keeps of later messages (``python -m tidepool stream-live``)."""
    return merged_view(VersionedTable(spark, table_path).read(), live_table(spark, live_path).read())


def live_table(spark: SparkSession, path: str) -> KeyedLog:
    """The stream layer: the newest row of every pin since the batch load."""
    return KeyedLog(spark, path, [KEY], VALUE_COLUMNS)


def category_counts(served: DataFrame) -> DataFrame:
    """Served pins per category value (NULL is its own group)."""
    return served.groupBy("category").agg(F.count(F.lit(1)).alias("pins"))


def media_mix(served: DataFrame) -> DataFrame:
    """Pins and downloads per (category, media), per category and in total.
    One rollup; grouping ids tell a rolled-up NULL from a NULL value."""
    g = F.grouping_id("category", "is_image_or_video")
    rolled = served.rollup("category", "is_image_or_video").agg(
        g.alias("g"),
        F.count(F.lit(1)).alias("pins"),
        F.count(F.when(F.col("downloaded") == 1, 1)).alias("downloaded"),
    )
    level = F.when(F.col("g") == 0, "cell").when(F.col("g") == 1, "category").otherwise("total")
    return rolled.select(level.alias("level"), "category", "is_image_or_video", "pins", "downloaded")


def republish(served: DataFrame) -> DataFrame:
    """Each served row as a topic message value: the eleven contract fields in
    contract order, ``index`` holding id_index, NULLs written as JSON null,
    ASCII only."""
    cols = [F.col(KEY).alias("index") if f == "index" else F.col(f) for f in CONTRACT_FIELDS]
    return served.select(KEY, encode_record(cols).alias("value"))


def served_sql(spark: SparkSession, root: str) -> DataFrame:
    """The standing analyst query over the served table after the daily load."""
    return run_sql(spark, served_after_load(spark, root))


def served_sql_by_media(spark: SparkSession, root: str) -> DataFrame:
    """Pins per media type and download flag after the daily load."""
    return run_sql(spark, served_after_load(spark, root), MEDIA_OVERVIEW_SQL)


def served_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Served pins per category after the daily load."""
    return category_counts(served_after_load(spark, root))


def served_media_mix(spark: SparkSession, root: str) -> DataFrame:
    """Media type and download mix per category after the daily load, with subtotals."""
    return media_mix(served_after_load(spark, root))


def served_republish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the served table after the load as keyless messages to a new
    file-backed topic (under the session's checkpoint root) and return each
    key with its message value, as read back from the topic."""
    rows = republish(served_after_load(spark, root))
    topic = Topic("pin_republish", path=fresh_dir(spark, "republish-topic"))
    topic.write(rows.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value")))
    value = F.col("value").cast("string")
    return topic.read(spark).select(F.get_json_object(value, "$.index").cast("int").alias(KEY), value.alias("value"))


def served_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality profile of the served table after the daily load: per
    served column, NULL values, empty strings and exact placeholders still
    present. Cleaning guarantees the last count is 0; a non-zero value means
    a row reached the table without the shared cleaning."""
    return null_profile(served_after_load(spark, root))
