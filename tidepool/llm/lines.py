"""Line deduplication: every line is kept in the first document that has it.

A line's key is the line without ASCII white space at its ends and with A-Z
lower-cased. Lines are compared by two 64-bit hashes of their keys. Hashes are
range-partitioned and sorted by document and position, and the first document
of each hash is read off that order. A frequent line would put a large part of
the corpus into one partition, so each hash is first split into blocks of
documents; the winners of the blocks, a bounded number, then meet once more.

The result of the search is a bitmap per document, not text: one 64-bit word
for 64 lines, a set bit for a line that stays. Documents that keep every line
have no bitmap.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.session import stored
from tidepool.sources.tables import read_table

ASCII_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCKS = 1024


def split_lines(text: F.Column) -> F.Column:
    """Lines between newlines; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Per document that loses lines: ``doc_id``, ``text_hash``, ``keep``.

    ``keep`` is an array of 64-bit words; bit ``i % 64`` of word ``i div 64``
    is set when line ``i`` stays, and lines beyond the last word stay. Keys
    shorter than ``min_chars`` code points are never dropped. Within the first
    document all lines of a key stay. Rows with one ``doc_id`` count as one
    document, a null id as the smallest.
    """
    line = F.translate(F.btrim("line", F.lit(ASCII_SPACE)), UPPER, LOWER)
    lines = (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(split_lines(F.col("text"))).alias("pos", "line"))
        .select("doc_id", "text_hash", "pos", line.alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc_id", "text_hash", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).cast("int"))
    )
    in_block = Window.partitionBy("h1", "h2", "block").orderBy("doc_id", "pos")
    in_all = Window.partitionBy("h1", "h2").orderBy("doc_id", "pos")
    first = F.first("doc_id")
    sorted_lines = (
        stored(lines, "line-hashes")
        .repartitionByRange("h1", "h2", "block")
        .withColumn("repeated", ~F.col("doc_id").eqNullSafe(first.over(in_block)))
    )
    winners = sorted_lines.where(~F.col("repeated")).withColumn("repeated", ~F.col("doc_id").eqNullSafe(first.over(in_all)))
    dropped = sorted_lines.where("repeated").unionByName(winners.where("repeated"))
    words = (
        dropped.groupBy("doc_id", "text_hash", F.expr("pos div 64").cast("int").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, pos % 64))").alias("bits"))
        .groupBy("doc_id", "text_hash")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words"), F.max("word").alias("last"))
    )
    keep = "transform(sequence(0, last), w -> ~coalesce(try_element_at(words, w), 0L))"
    return words.select("doc_id", "text_hash", F.expr(keep).alias("keep"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``docs`` with the lines in ``text`` that stay, plus ``n_lines`` (before)
    and ``n_dropped``. All other columns are passed on; repeated rows get equal
    results. ``n_lines`` and ``n_dropped`` replace columns of these names."""
    maps = keep_bitmaps(docs, min_chars).select(
        F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), F.col("keep").alias("_keep")
    )
    same = docs["doc_id"].eqNullSafe(maps["_doc_id"]) & (F.xxhash64(docs["text"]) == maps["_text_hash"])
    stays = "i div 64 >= size(_keep) or (shiftright(_keep[cast(i div 64 as int)], i % 64) & 1L) = 1L"
    kept = F.when(F.col("_keep").isNull(), F.col("_lines")).otherwise(F.expr(f"filter(_lines, (x, i) -> {stays})"))
    return (
        docs.join(maps, same, "left")
        .withColumn("_lines", split_lines(F.col("text")))
        .withColumn("_kept", kept)
        .withColumns(
            {
                "n_lines": F.size("_lines").cast("long"),
                "n_dropped": (F.size("_lines") - F.size("_kept")).cast("long"),
                "text": F.concat_ws("\n", "_kept"),
            }
        )
        .select(*docs.columns, *[c for c in ("n_lines", "n_dropped") if c not in docs.columns])
    )


def line_dedup(spark: SparkSession, tables_root: str) -> DataFrame:
    """Per document: its lines, how many repeat an earlier document's, and the
    SHA-256 of the text that stays."""
    docs = read_table(spark, tables_root, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
