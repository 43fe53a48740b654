"""Periodic runs: stretches of a text in which the same words come round again.

A run is a longest stretch of words that equals itself when moved by its period,
and holds the period at least twice. Moving it gives two equal phrases that the
words on either side tell apart: a maximal pair. All maximal pairs of a text are
read off its LCP-interval tree, built from the bottom up over the suffix array.
Every interval has the places of its phrase in order, each in the class of the
word on its left; where two intervals meet, places of different classes are
pairs. A pair no farther apart than its phrase is long is a run, with no need to
extend it. A run of many periods is also found at multiples of its period, of
which the smallest counts.

A text is searched where it stands, so nothing is shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.llm.contamination import suffix_order
from tidepool.llm.text import utf8

LEAST_WORDS = 12


def has_recurring_phrase(words: list[bytes], size: int) -> bool:
    """Whether ``size`` consecutive words may stand in a text twice. Phrases are
    compared by a hash: a clash costs time, and no phrase is missed."""
    if len(words) <= size:
        return False
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    phrase = np.zeros(len(h) - size + 1, np.uint64)
    for i in range(size):
        phrase = phrase * np.uint64(0x9E3779B97F4A7C15) + h[i : i + len(phrase)]
    phrase.sort()
    return bool((phrase[1:] == phrase[:-1]).any())


def shared_lengths(s: list[int], order: list[int]) -> list[int]:
    """How many words each suffix in ``order`` shares with the one before it."""
    rank = [0] * len(s)
    for r, i in enumerate(order):
        rank[i] = r
    out, same, n = [0] * len(s), 0, len(s)
    for i, r in enumerate(rank):
        if r:
            j = order[r - 1]
            while i + same < n and j + same < n and s[i + same] == s[j + same]:
                same += 1
            out[r] = same
            same = max(same - 1, 0)
        else:
            same = 0
    return out


def meet(a: list[int], b: list[int], size: int, left: list[int], pairs: list[tuple[int, int, int]]) -> list[int]:
    """Join the places of two intervals whose phrases share ``size`` words, and
    add the maximal pairs between them that are at most ``size`` apart.

    Where a phrase overlaps or touches itself more than once, all its places but
    the first follow the same word. So of the places before one only the farthest
    in reach can be of another class, and of those after it only the next."""
    if len(a) < len(b):
        a, b = b, a
    for i in b:
        at, first = bisect_left(a, i), bisect_left(a, i - size)
        if first < at and left[a[first]] != left[i]:
            pairs.append((a[first], i, size))
        if at < len(a) and a[at] - i <= size and left[a[at]] != left[i]:
            pairs.append((i, a[at], size))
    for i in b:
        insort(a, i)
    return a


def close_maximal_pairs(s: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Places and length of all maximal pairs of phrases that have at least
    ``least`` words and are no farther apart than they are long."""
    order, left = suffix_order(s).tolist(), [-1, *s.tolist()]
    pairs: list[tuple[int, int, int]] = []
    open_intervals, shared = [[order[0]]], []
    for place, size in zip(order[1:] + [0], shared_lengths(s.tolist(), order)[1:] + [0]):
        while shared and shared[-1] > size:
            last = open_intervals.pop()
            open_intervals[-1] = meet(open_intervals[-1], last, shared.pop(), left, pairs)
        if size < least:
            open_intervals = [[place]]
        else:
            shared.append(size)
            open_intervals.append([place])
    return pairs


def find_runs(words: list[bytes], least_words: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of at least ``least_words`` words,
    in order."""
    least = (least_words + 1) // 2
    if not has_recurring_phrase(words, least):
        return []
    numbers: dict[bytes, int] = {}
    s = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    runs: dict[tuple[int, int], int] = {}
    for i, j, size in close_maximal_pairs(s, least):
        stretch = (i, size + j - i)
        if stretch[1] >= least_words:
            runs[stretch] = min(runs.get(stretch, j - i), j - i)
    return sorted((start, length, period) for (start, length), period in runs.items())


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run has after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [w for w, inside in zip(words, np.cumsum(change).tolist()) if not inside]


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUNS = T.ArrayType(T.StructType().add("start", T.LongType()).add("length", T.LongType()).add("period", T.LongType()))


@F.arrow_udf(T.StructType().add("runs", RUNS).add("text", T.StringType()))
def collapsed(texts: pa.Array) -> pa.Array:
    """A column function: text to its runs and to the words that stay when every
    run is cut down to its first period, joined by spaces."""
    runs, kept = [], []
    for text in utf8(texts):
        words = text.split()
        found = find_runs(words)
        runs.append([{"start": a, "length": n, "period": p} for a, n, p in found])
        kept.append(b" ".join(without_repeats(words, found) if found else words).decode())
    return pa.StructArray.from_arrays([pa.array(runs, pa.list_(RUN)), pa.array(kept, pa.string())], ["runs", "text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with every run in ``text`` cut down to its first period, and the
    runs of the text as it was in ``runs``: first word, number of words, period.

    Words stand between ASCII white space and are joined by one space. A null text
    has no runs and becomes empty. All rows and other columns stay; a column named
    ``runs`` is replaced."""
    rest = [c for c in docs.columns if c not in ("text", "runs")]
    return docs.select(*rest, collapsed("text").alias("_c")).select(*rest, "_c.text", "_c.runs")


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document of ``docs(doc_id, text)``: the number of its runs, the longest
    one (the first of several), and digests of all runs and of the text that is
    left when they are collapsed."""
    found = collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("n"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", "runs", "text", longest.alias("longest"), F.array_join(lines, "").alias("lines")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.s")).alias("start"),
        F.col("longest.n").alias("length"),
        (-F.col("longest.p")).alias("period"),
        F.expr("1000 * longest.n div -longest.p").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
