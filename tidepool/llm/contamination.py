"""Benchmark decontamination with an FM-index over each shard of documents.

A shard is a run of documents inside a task. Its words become numbers of the
benchmark's vocabulary; stretches of words that no benchmark item has are one
separator. The shard's Burrows-Wheeler transform is kept in a wavelet matrix,
and all benchmark windows are searched backwards through its ranks together.
Places are read from sampled suffix positions and merged into spans of words.

The index lives in the task, so documents are neither shuffled nor stored.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.llm.text import plain_text, utf8
from tidepool.session import stored
from tidepool.sources.tables import read_table

SHARD_WORDS = 1 << 18
SAMPLE_STEP = 16
GROUP_BYTES = 32 << 20


def suffix_order(s: np.ndarray) -> np.ndarray:
    """Suffix array of ``s`` (numbers from 0) by prefix doubling; after the
    first round only suffixes that still tie are sorted again."""
    n = len(s)
    width = max(1, int(s.max(initial=0) + 1).bit_length())
    k = max(1, 62 // width)
    key, padded = np.zeros(n, np.int64), np.concatenate([s.astype(np.int64) + 1, np.zeros(k, np.int64)])
    for i in range(k):
        key = key << width | padded[i : i + n]
    order = np.argsort(key, kind="stable")
    new = np.concatenate([[True], key[order][1:] != key[order][:-1]])[:n]
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    while True:
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            return order
        at = order[tied]
        key = rank[at] << 32 | (rank[np.minimum(at + k, n)] + 1)
        again = np.argsort(key, kind="stable")
        order[tied], key = at[again], key[again]
        new[tied] = np.concatenate([[True], key[1:] != key[:-1]])
        rank[order[tied]] = np.maximum.accumulate(np.where(new, np.arange(n), 0))[tied]
        k *= 2


class FmIndex:
    """Occurrences of many phrases in one sequence of numbers below ``size``."""

    def __init__(self, s: np.ndarray, size: int):
        order = suffix_order(s)
        self.n, self.levels = len(s), []
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(s, minlength=size))])
        row = s[order - 1]
        # Steps back end at a separator, so none of them passes the end of the sequence.
        sampled = (order % SAMPLE_STEP == 0) | (row == 0)
        for bit in reversed(range(max(1, (size - 1).bit_length()))):
            ones = (row >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]), int(len(s) - ones.sum())))
            row = np.concatenate([row[~ones], row[ones]])
        self.sampled, self.sample_rank, self.samples = sampled, np.cumsum(sampled) - 1, order[sampled]

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each row of the transform."""
        low = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            row = np.where(one, zeros + ones[row], row - ones[row])
            low = np.where(one, zeros + ones[low], low - ones[low])
        return row - low

    def symbol(self, row: np.ndarray) -> np.ndarray:
        """The transform's symbol in each row."""
        out = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            one = ones[row + 1] > ones[row]
            out |= one.astype(np.int64) << bit
            row = np.where(one, zeros + ones[row], row - ones[row])
        return out

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row range of each phrase; ``phrases`` is padded on the right."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n)
        for i in reversed(range(phrases.shape[1])):
            on = np.flatnonzero((lengths > i) & (low < high))
            c = phrases[on, i]
            low[on], high[on] = (self.starts[c] + self.rank(c, x[on]) for x in (low, high))
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Place of each row's suffix: steps back to the nearest sampled one."""
        out, steps, left = np.empty(len(rows), np.int64), 0, np.arange(len(rows))
        while len(left):
            known = self.sampled[rows]
            out[left[known]] = self.samples[self.sample_rank[rows[known]]] + steps
            left, rows, steps = left[~known], rows[~known], steps + 1
            c = self.symbol(rows)
            rows = self.starts[c] + self.rank(c, rows)
        return out


@dataclass
class Windows:
    """The distinct word windows of some benchmark items."""

    vocabulary: dict[bytes, int]
    phrases: np.ndarray
    lengths: np.ndarray
    items: list[list[int]]


def windows(items: list[tuple[int | None, bytes]], words: int) -> Windows:
    """Windows of ``words`` consecutive words; a shorter item is one window, an
    item without words has none. An item without id is searched all the same."""
    vocabulary: dict[bytes, int] = {}
    found: dict[tuple, set] = {}
    for item, text in items:
        ids = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in plain_text(text).split()]
        for i in range(max(1, len(ids) - words + 1) if ids else 0):
            found.setdefault(tuple(ids[i : i + words]), set()).update([] if item is None else [item])
    phrases = np.zeros((len(found), words), np.int64)
    for row, phrase in zip(phrases, found):
        row[: len(phrase)] = phrase
    return Windows(vocabulary, phrases, np.array([len(p) for p in found], np.int64), [sorted(i) for i in found.values()])


def _find(texts: list[list[bytes]], w: Windows) -> list[tuple[list, set]]:
    """Merged spans (first and last word) and items of each text of a shard."""
    sizes = np.array([len(t) + 1 for t in texts])
    get = w.vocabulary.get
    ids = np.concatenate([np.append(np.fromiter(map(get, t, repeat(0)), np.int64, len(t)), 0) for t in texts])
    kept = np.flatnonzero((ids > 0) | np.concatenate([[True], ids[:-1] > 0]))
    index = FmIndex(ids[kept], len(w.vocabulary) + 1)
    low, high = index.search(w.phrases, w.lengths)
    count = np.maximum(high - low, 0)
    phrase = np.repeat(np.arange(len(count)), count)
    rows = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count) + low[phrase]
    begin = kept[index.locate(rows)]
    order = np.argsort(begin, kind="stable")
    begin, phrase = begin[order], phrase[order]
    starts = np.cumsum(sizes) - sizes
    out: list[tuple[list, set]] = [([], set()) for _ in texts]
    text = np.searchsorted(starts, begin, side="right") - 1
    for t, first, last, p in zip(text.tolist(), (begin - starts[text]).tolist(), (begin - starts[text] + w.lengths[phrase] - 1).tolist(), phrase.tolist()):
        spans, items = out[t]
        items.update(w.items[p])
        if spans and first <= spans[-1][1] + 1:
            spans[-1][1] = max(spans[-1][1], last)
        else:
            spans.append([first, last])
    return out


FOUND = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.list_(pa.int64()))), ("items", pa.list_(pa.int64()))])


def find_passages(spark: SparkSession, w: Windows):
    """A column function: text to its number of words, the merged spans of
    words that benchmark windows cover, and the items found."""
    shared = spark.sparkContext.broadcast(w)

    @F.arrow_udf("struct<n_words bigint, spans array<array<bigint>>, items array<bigint>>")
    def find(texts: pa.Array) -> pa.Array:
        out, shard, size = [], [], 0
        for i, text in enumerate(utf8(texts)):
            shard.append(plain_text(text).split())
            size += len(shard[-1])
            if size > SHARD_WORDS or i == len(texts) - 1:
                found = _find(shard, shared.value)
                out += [{"n_words": len(t), "spans": s, "items": sorted(i)} for t, (s, i) in zip(shard, found)]
                shard, size = [], 0
        return pa.array(out, FOUND)

    return find


def contamination(docs: DataFrame, benchmark: DataFrame, words: int = 10, name: str = "found") -> DataFrame:
    """``docs`` with a column ``name``: ``n_words``, ``spans`` and ``items``.

    The benchmark is searched in groups of about ``GROUP_BYTES`` of text, so
    what is broadcast at once is bounded whatever its size; the spans of a
    further group are added to those before. Null texts have no words.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").distinct()
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups = total // GROUP_BYTES + 1
    out = docs
    for g in range(groups):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == g)
        find = find_passages(spark, windows([(r[0], (r[1] or "").encode()) for r in part.sort("item_id", "text").collect()], words))
        if not g:
            out = out.withColumn(name, find("text"))
            continue
        more = f"{name}_more"
        both = out.withColumn(more, find("text"))
        merged = F.struct(
            F.col(f"{name}.n_words").alias("n_words"),
            merge_spans(F.concat(f"{name}.spans", f"{more}.spans")).alias("spans"),
            F.array_union(f"{name}.items", f"{more}.items").alias("items"),
        )
        out = stored(both.withColumn(name, merged).drop(more), "passages")
    return out


@F.arrow_udf(T.ArrayType(T.ArrayType(T.LongType())))
def merge_spans(spans: pa.Array) -> pa.Array:
    """Spans in order, those that touch as one."""
    out = []
    for row in spans.to_pylist():
        merged: list[list[int]] = []
        for first, last in sorted(row):
            if merged and first <= merged[-1][1] + 1:
                merged[-1][1] = max(merged[-1][1], last)
            else:
                merged.append([first, last])
        out.append(merged)
    return pa.array(out, pa.list_(pa.list_(pa.int64())))


@F.arrow_udf(T.StringType())
def cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without the words of the spans and what stands between them;
    a newline takes the place of each span."""
    out = []
    for text, cuts in zip(texts, spans):
        text, cuts = text.as_py(), cuts.as_py()
        if cuts:
            raw = (text or "").encode()
            blank = np.frombuffer(b" " + plain_text(raw) + b" ", np.uint8)
            blank = np.isin(blank, np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8))
            first, last = np.flatnonzero(blank[:-1] & ~blank[1:]), np.flatnonzero(~blank[:-1] & blank[1:])
            parts, at = [], 0
            for a, b in cuts:
                parts.append(raw[at : first[a]])
                at = last[b]
            text = b"\n".join([*parts, raw[at:]]).decode()
        out.append(text)
    return pa.array(out, pa.string())


def decontaminate(docs: DataFrame, benchmark: DataFrame, words: int = 10) -> DataFrame:
    """``docs`` with benchmark passages cut out of ``text``; other texts and columns of
    any name are passed on unchanged."""
    columns = docs.columns
    name = "_" * max(map(len, columns)) + "found"
    found = contamination(docs, benchmark, words, name)
    cut = F.when(F.size(f"{name}.spans") > 0, cut_spans("text", f"{name}.spans")).otherwise(F.col("text"))
    return found.withColumn("text", cut).select(*columns)


def contaminated_documents(spark: SparkSession, tables_root: str) -> DataFrame:
    """Per document: how many of its words stand in windows of ten words that a
    benchmark item has, and which items those are."""
    docs = read_table(spark, tables_root, "documents").select("doc_id", "text")
    found = contamination(docs, read_table(spark, tables_root, "benchmark"))
    n_hit = F.expr("aggregate(found.spans, 0L, (n, s) -> n + s[1] - s[0] + 1)")
    names = F.array_sort(F.transform("found.items", lambda i: i.cast("string")))
    return found.select("doc_id", "found", n_hit.alias("n_hit")).select(
        "doc_id",
        "found.n_words",
        "n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
