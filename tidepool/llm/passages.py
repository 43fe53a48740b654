"""Passage deduplication with repeated-phrase automata.

A passage is a run of at least ``words`` words that an earlier document has
too. Every such run holds a phrase that both documents select in the same way:
of the short phrases in each window of ``words`` words the one with the lowest
hash. Phrases selected by different texts are confirmed as recurring.

Documents are dealt to shards together with the recurring phrases they hold.
Each shard compiles its phrases into an Aho-Corasick automaton and streams its
documents through it. Only windows whose selected phrase is located can recur; they are
digested, and the smallest document of each digest keeps its words. A shard's
size does not depend on how many shards there are, so the work grows with the
text.
"""

from __future__ import annotations

import hashlib

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.llm.contamination import merge_spans
from tidepool.llm.text import utf8
from tidepool.session import stored
from tidepool.sources.tables import read_table

PHRASE_WORDS = 8
SHARD_BYTES = 8 << 20


def word_starts(joined: bytes) -> np.ndarray:
    """Start of each word of words joined by single spaces, then the place
    where a further word would start."""
    return np.concatenate([[0], np.flatnonzero(np.frombuffer(joined + b" ", np.uint8) == 32) + 1])


def lowest_phrases(joined: bytes, words: int) -> np.ndarray:
    """For each window of ``words`` words the first word of its phrase with the
    lowest hash."""
    at = word_starts(joined)
    if len(at) <= words:
        return np.zeros(0, np.int64)
    spans = zip(at[:-PHRASE_WORDS].tolist(), (at[PHRASE_WORDS:] - 1).tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b]) for a, b in spans], np.uint64)
    lowest = np.lib.stride_tricks.sliding_window_view(hashes, words - PHRASE_WORDS + 1).argmin(1)
    return lowest + np.arange(len(lowest))


def selected_phrases(joined: bytes, words: int) -> list[bytes]:
    """The phrases with the lowest hash in some window of ``words`` words."""
    at = word_starts(joined)
    return sorted({joined[at[i] : at[i + PHRASE_WORDS] - 1] for i in np.unique(lowest_phrases(joined, words))})


def recurring_windows(joined: bytes, phrases: ahocorasick.Automaton, words: int) -> np.ndarray:
    """First words of the windows whose selected phrase is in the automaton,
    whose entries stand between spaces and have their length as value."""
    at = word_starts(joined)
    found = np.array([end + 1 - size for end, size in phrases.iter(f" {joined.decode('latin-1')} ")], np.int64)
    located = np.searchsorted(at, found)
    return np.flatnonzero(np.isin(lowest_phrases(joined, words), located)) if len(located) else located


def _summary(words: int):
    """A column function: words of a text, SHA-256 of the words joined by
    spaces, their bytes, and the selected phrases."""

    @F.arrow_udf("struct<n_words bigint, sha string, size bigint, phrases array<binary>>")
    def summary(texts: pa.Array) -> pa.Array:
        rows = []
        for text in utf8(texts):
            split = text.split()
            joined = b" ".join(split)
            sha = hashlib.sha256(joined).hexdigest()
            rows.append({"n_words": len(split), "sha": sha, "size": len(joined), "phrases": selected_phrases(joined, words)})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("sha", pa.string()), ("size", pa.int64()), ("phrases", pa.list_(pa.binary()))]))

    return summary


def _located(words: int):
    """The work of a shard: texts with windows that may recur."""
    schema = pa.schema([("doc_id", pa.int64()), ("sha", pa.string()), ("starts", pa.list_(pa.int64())), ("digests", pa.list_(pa.binary()))])

    def locate(texts: pa.Table, known: pa.Table) -> pa.Table:
        automaton = ahocorasick.Automaton()
        owners = set()
        for phrase, doc_id, sha in zip(*(known[c].to_pylist() for c in ("phrase", "doc_id", "sha"))):
            if phrase is None:
                owners.add((doc_id, sha))
            else:
                entry = f" {phrase.decode('latin-1')} "
                automaton.add_word(entry, len(entry))
        rows = []
        if len(automaton):
            automaton.make_automaton()
            for doc_id, text in zip(texts["doc_id"], texts["text"]):
                joined = b" ".join((text.as_py() or "").encode().split())
                key = (doc_id.as_py(), hashlib.sha256(joined).hexdigest())
                starts = recurring_windows(joined, automaton, words) if key in owners else ()
                owners.discard(key)
                if len(starts):
                    at = word_starts(joined)
                    spans = zip(at[starts].tolist(), (at[starts + words] - 1).tolist())
                    digests = [hashlib.blake2b(joined[a:b], digest_size=16).digest() for a, b in spans]
                    rows.append({"doc_id": key[0], "sha": key[1], "starts": starts.tolist(), "digests": digests})
        return pa.Table.from_pylist(rows, schema)

    return locate


@F.arrow_udf(T.StringType())
def kept_words(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """The words of the texts that stand outside the removed spans, joined by
    spaces."""
    rows = []
    for text, spans in zip(utf8(texts), removed.to_pylist()):
        words = text.split()
        for first, last in reversed(spans or []):
            del words[first : last + 1]
        rows.append(b" ".join(words).decode())
    return pa.array(rows, pa.string())


def repeated_passages(docs: DataFrame, words: int = 50) -> DataFrame:
    """``docs`` with ``n_words`` and ``removed``, the spans (first and last
    word) of repeated passages in order; ``kept_words`` gives the text without
    them.

    A word goes when a window of ``words`` words around it also starts in a
    document with a smaller id. Null texts have no words. Rows without an id
    lose nothing and no other row loses words to them. Repeated rows get equal
    results.
    """
    texts = docs.select("doc_id", "text")
    row_key = F.xxhash64("text").alias("_key")
    base = stored(texts.select("doc_id", row_key, _summary(words)("text").alias("s")).select("doc_id", "_key", "s.*"), "phrases")
    shards = (base.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]) // SHARD_BYTES + 1
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard")

    first = base.groupBy("sha").agg(F.min("doc_id").alias("first_id"))
    recurring = (
        base.where("doc_id is not null")
        .select(F.xxhash64("sha").alias("text_key"), shard, F.explode("phrases").alias("phrase"))
        .groupBy("phrase")
        .agg(F.min("text_key").alias("a"), F.max("text_key").alias("b"), F.collect_set("shard").alias("shards"))
        .where("a < b")
        .select(F.explode("shards").alias("shard"), "phrase", F.lit(None).cast("bigint").alias("doc_id"), F.lit(None).cast("string").alias("sha"))
    )
    owners = first.where("first_id is not null").select(F.col("first_id").alias("doc_id"), "sha").select(shard, F.lit(None).cast("binary").alias("phrase"), "doc_id", "sha")
    located = stored(
        texts.where("doc_id is not null")
        .select(shard, "doc_id", "text")
        .groupBy("shard")
        .cogroup(recurring.unionByName(owners).groupBy("shard"))
        .applyInArrow(_located(words), "doc_id bigint, sha string, starts array<bigint>, digests array<binary>"),
        "located",
    )
    windows = located.select("doc_id", F.xxhash64("sha").alias("text_key"), F.explode(F.arrays_zip("starts", "digests")).alias("w")).select(
        "doc_id", "text_key", F.col("w.starts").cast("int").alias("start"), F.col("w.digests").alias("digest")
    )
    # Stored, so that the join below deals out both sides anew and can split a
    # passage that very many documents share.
    owner = stored(windows.groupBy("digest").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where("owner < last").drop("last"), "owners")
    repeated = windows.join(owner, "digest").where("owner < doc_id").groupBy("doc_id", "text_key").agg(F.collect_list("start").alias("at"))
    cut = (
        located.select("doc_id", "sha", F.xxhash64("sha").alias("text_key"))
        .join(repeated, ["doc_id", "text_key"])
        .select("doc_id", "sha", merge_spans(F.transform("at", lambda a: F.array(a.cast("long"), a + F.lit(words - 1).cast("long")))).alias("spans"))
    )
    copy = (F.col("doc_id") > F.col("first_id")) & (F.col("n_words") >= words)
    whole = F.array(F.array(F.lit(0).cast("long"), F.col("n_words") - 1))
    found = (
        base.select("doc_id", "_key", "sha", "n_words")
        .distinct()
        .join(first, "sha", "left")
        .join(cut, ["doc_id", "sha"], "left")
        .select(F.col("doc_id").alias("_id"), "_key", "n_words", F.when(copy, whole).otherwise(F.coalesce("spans", F.array().cast("array<array<bigint>>"))).alias("removed"))
    )
    rest = [c for c in docs.columns if c not in ("n_words", "removed")]
    same = F.col("doc_id").eqNullSafe(F.col("_id"))
    return docs.select(*rest, row_key).join(found.withColumnRenamed("_key", "_of"), same & (F.col("_key") == F.col("_of"))).select(*rest, "n_words", "removed")


def passage_dedup(spark: SparkSession, tables_root: str) -> DataFrame:
    """What every document keeps when passages of fifty words that an earlier
    document has are removed."""
    found = repeated_passages(read_table(spark, tables_root, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        "n_words",
        F.expr("aggregate(removed, 0L, (n, s) -> n + s[1] - s[0] + 1)").alias("n_removed"),
        F.sha2(kept_words("text", "removed"), 256).alias("kept_sha256"),
    )
