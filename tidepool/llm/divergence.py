"""How the vocabulary of each source differs from that of others in its language.

A language keeps the terms that enough of its documents have. In sorted order they
are built into minimal acyclic transducers: automata that share beginnings and
endings of terms and add up, on the way through a term, to its lexicographic
ordinal. The texts are then streamed through the transducers, which recount the
kept terms per source, and ordinals break ties between equally divergent terms.

The vocabulary grows with the corpus, so it is cut into ranges of a bounded number
of terms. Each range has its own transducer in one task, and the words of a text go
to the ranges they fall in, counted as far as a task has read.

Shares are parts in a billion with one added to every count, in whole numbers.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.text import utf8
from tidepool.session import stored
from tidepool.sources.tables import read_table

RANGE_TERMS = 1 << 14
TASK_BYTES = 32 << 20
COUNTED_AT_ONCE = 400_000
CELLS = 1 << 20
# Lower-cases A-Z; every other ASCII byte that is no letter becomes a space.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
_FINAL = -1


def terms(text: bytes) -> list[bytes]:
    """Stretches of letters and non-ASCII characters, with A-Z lower-cased."""
    return text.translate(_LETTERS).split()


class Transducer:
    """Sorted distinct terms and their ordinals.

    A state maps the next byte to the number of terms that come before those
    behind it, and to the next state. States with the same terms ahead of them
    are one."""

    def __init__(self, sorted_terms: list[bytes]):
        self._states: dict[tuple, tuple[dict, int]] = {}
        unfinished: list[tuple[list, list]] = [([], [])]
        last = b""
        for term in [*sorted_terms, b""]:
            shared = next((i for i, (a, b) in enumerate(zip(last, term)) if a != b), min(len(last), len(term)))
            while len(unfinished) > shared + 1:
                arcs = unfinished.pop()
                unfinished[-1][0].append(last[len(unfinished) - 1])
                unfinished[-1][1].append(self._state(*arcs))
            if term:
                unfinished += [([], []) for _ in term[shared:]]
                unfinished[-1][0].append(_FINAL)
                unfinished[-1][1].append(None)
                last = term
        self.start, self.size = self._state(*unfinished[0])
        self.n_states = len(self._states)
        del self._states

    def _state(self, labels: list[int], targets: list) -> tuple[dict, int]:
        key = (*labels, *map(id, targets))
        if key not in self._states:
            before = [0, *accumulate(1 if t is None else t[1] for t in targets)]
            self._states[key] = ({c: (n, t and t[0]) for c, n, t in zip(labels, before, targets)}, before[-1])
        return self._states[key]

    def ordinal(self, term: bytes) -> int | None:
        """Place of a term among the sorted terms, from 0, or None."""
        state, n = self.start, 0
        for c in term:
            arc = state.get(c)
            if arc is None:
                return None
            n += arc[0]
            state = arc[1]
        return n if _FINAL in state else None


def _prefixed(lang: bytes, found: Counter) -> list[bytes]:
    """Keys of counted terms: the language, a zero byte and the term."""
    return [lang + b"\0" + t for t in found]


def _document_counts(batches):
    """``key`` and in how many texts it is, as far as the task has read."""
    seen: dict[bytes, Counter] = {}

    def rows():
        for lang, found in seen.items():
            yield pa.RecordBatch.from_arrays([pa.array(_prefixed(lang, found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["key", "n"])
        seen.clear()

    for batch in batches:
        for lang, text in zip(utf8(batch["lang"]), utf8(batch["text"])):
            seen.setdefault(lang, Counter()).update(set(terms(text)))
            if sum(map(len, seen.values())) > COUNTED_AT_ONCE:
                yield from rows()
    yield from rows()


def kept_terms(docs: DataFrame, least_docs: int) -> DataFrame:
    """``key`` (language and term) of the terms in at least ``least_docs`` texts of
    their language, and ``part``: the sorted keys are cut into parts of
    ``RANGE_TERMS``."""
    counts = docs.select("lang", "text").mapInArrow(_document_counts, "key binary, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    kept = stored(counts.where(F.col("n") >= least_docs).select("key"), "kept-terms")
    # The id has the number of the partition above 33 bits for the place in it.
    place = F.monotonically_increasing_id().alias("place")
    in_order = stored(kept.repartitionByRange("key").sortWithinPartitions("key").select("key", place), "terms-in-order")
    block = F.shiftright("place", 33).alias("block")
    blocks = in_order.groupBy(block).count().orderBy("block").collect()
    before = list(zip((r["block"] for r in blocks), accumulate((r["count"] for r in blocks), initial=0)))
    starts = docs.sparkSession.createDataFrame(before, "block bigint, before bigint")
    ordinal = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return in_order.select("key", "place", block).join(F.broadcast(starts), "block").select("key", F.floor(ordinal / RANGE_TERMS).cast("int").alias("part"))


def add_up(cells: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct cells in order, each with the sum of its counts."""
    order = np.argsort(cells, kind="stable")
    cells = cells[order]
    first = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]])[: len(cells)])
    return cells[first], np.add.reduceat(counts[order], first) if len(first) else counts


class RangeCounts:
    """Occurrences of the terms of one range, found by its transducer."""

    def __init__(self, keys: list[bytes]):
        self.keys = sorted(keys)
        self.transducer = Transducer(self.keys)
        self.sources: dict[bytes, int] = {}
        self.cells, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, words: pa.Table) -> None:
        """Count ``words(key, source, n)``; a word that is no kept term passes."""
        at = [words[c].combine_chunks().dictionary_encode() for c in ("key", "source")]
        ordinals = np.array([-1 if (i := self.transducer.ordinal(k)) is None else i for k in at[0].dictionary.to_pylist()], np.int64)
        sources = np.array([self.sources.setdefault(s, len(self.sources)) for s in at[1].dictionary.to_pylist()], np.int64)
        ordinal, source = ordinals[at[0].indices.to_numpy()], sources[at[1].indices.to_numpy()]
        known = ordinal >= 0
        cells = (ordinal << 32 | source)[known]
        self.cells, self.counts = add_up(np.concatenate([self.cells, cells]), np.concatenate([self.counts, words["n"].to_numpy()[known]]))

    def rows(self, part: int) -> pa.RecordBatch:
        """``part``, ``lang``, ``ordinal`` over all ranges, ``term``, ``source``, ``n``."""
        names, split = [s.decode() for s in self.sources], [[x.decode() for x in k.rsplit(b"\0", 1)] for k in self.keys]
        langs, words = (pa.array([k[i] for k in split], pa.string()) for i in (0, 1))
        ordinal, source = self.cells >> 32, pa.array(self.cells & (1 << 32) - 1)
        columns = [pa.array(np.full(len(ordinal), part, np.int32)), langs.take(pa.array(ordinal)), pa.array(ordinal + part * RANGE_TERMS), words.take(pa.array(ordinal))]
        return pa.RecordBatch.from_arrays([*columns, pa.array(names, pa.string()).take(source), pa.array(self.counts)], ["part", "lang", "ordinal", "term", "source", "n"])


def recount(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """``part``, ``lang``, ``ordinal``, ``term``, ``source`` and ``n``, the number of
    occurrences, of every kept term in every source that has it.

    A range whose words are many is dealt to several tasks, each with a transducer
    of its own."""
    ranges = kept.groupBy("part").agg(F.min("key").alias("first")).orderBy("part").collect()
    if not ranges:
        return docs.sparkSession.createDataFrame([], f"part int, {USES}")
    firsts = [bytes(r["first"]) for r in ranges]
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0]
    tasks = size // (len(ranges) * TASK_BYTES) + 1

    def words(batches):
        """Words of the texts on their way to the transducer of their range."""
        seen: dict[tuple[bytes, bytes], Counter] = {}
        own = TaskContext.get().partitionId() % tasks

        def rows():
            for (lang, source), found in seen.items():
                keys = _prefixed(lang, found)
                slots = np.array([bisect_right(firsts, k, 1) - 1 for k in keys], int) * tasks + own
                columns = [pa.array(slots, pa.int32()), pa.array(keys, pa.binary()), pa.array([source] * len(keys), pa.binary()), pa.array(list(found.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["slot", "key", "source", "n"])
            seen.clear()

        for batch in batches:
            for lang, source, text in zip(utf8(batch["lang"]), utf8(batch["source"]), utf8(batch["text"])):
                seen.setdefault((lang, source), Counter()).update(terms(text))
                if sum(map(len, seen.values())) > COUNTED_AT_ONCE:
                    yield from rows()
        yield from rows()

    def streamed(batches):
        """Rows come by slot, the kept terms of its range first."""
        slot, keys, counts, waiting, size = None, [], None, [], 0

        def count():
            nonlocal counts, waiting, size
            if waiting:
                counts = counts or RangeCounts(keys)
                counts.add(pa.Table.from_batches(waiting))
                waiting, size = [], 0

        for batch in batches:
            slots = batch["slot"].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], slots[1:] != slots[:-1]])[: len(slots)]).tolist()
            for a, b in zip(starts, [*starts[1:], len(slots)]):
                if slots[a] != slot:
                    count()
                    if counts:
                        yield counts.rows(slot // tasks)
                    slot, keys, counts = int(slots[a]), [], None
                part = batch.slice(a, b - a)
                terms_first = part["n"].null_count
                keys += part["key"][:terms_first].to_pylist()
                waiting.append(part.slice(terms_first))
                size += len(waiting[-1])
                if size > COUNTED_AT_ONCE:
                    count()
        count()
        if counts:
            yield counts.rows(slot // tasks)

    text_words = docs.select("lang", "source", "text").mapInArrow(words, "slot int, key binary, source binary, n bigint")
    slots = F.explode(F.expr(f"sequence(part * {tasks}, part * {tasks} + {tasks - 1})"))
    rows = kept.select(slots.alias("slot"), "key", F.lit(None).cast("binary").alias("source"), F.lit(None).cast("bigint").alias("n")).unionByName(text_words)
    by_slot = rows.repartition(len(ranges) * tasks, "slot").sortWithinPartitions("slot", F.col("n").isNotNull())
    found = by_slot.mapInArrow(streamed, f"part int, {USES}")
    return found.groupBy("part", "lang", "ordinal", "term", "source").agg(F.sum("n").alias("n")) if tasks > 1 else found


USES = "lang string, ordinal bigint, term string, source string, n bigint"


def shares(counts: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Smoothed shares in parts of a billion, and one; ``size`` is the number of all
    terms and of all occurrences. Three digits at a time, so that no product
    overflows."""
    out, left = np.divmod(counts + 1, size)
    for _ in range(3):
        digits, left = np.divmod(left * 1000, size)
        out = out * 1000 + digits
    return out + 1


def compare(uses: DataFrame, sizes: dict[str, dict[str, int]], all_sizes: dict[str, int], top: int) -> DataFrame:
    """``lang``, ``source``, ``item``, ``value`` and ``ordinal``: for each range of
    terms the divergence of every two sources (no ordinal), and the ``top`` terms of
    every source."""

    def of_range(rows: pa.Table) -> pa.Table:
        out = []
        langs = rows["lang"].to_numpy()
        for lang in np.unique(langs):
            own = rows.filter(pa.array(langs == lang))
            names, size = list(sizes[lang]), np.array(list(sizes[lang].values()))
            column = {s: i for i, s in enumerate(names)}
            source = own["source"].combine_chunks().dictionary_encode()
            source = np.array([column[s] for s in source.dictionary.to_pylist()])[source.indices.to_numpy()]
            ordinals, first, term = np.unique(own["ordinal"].to_numpy(), return_index=True, return_inverse=True)
            counts, words = own["n"].to_numpy(), own["term"].combine_chunks()
            apart, best = np.zeros((len(names), len(names)), np.int64), [np.zeros((0, 2), np.int64)] * len(names)
            step = CELLS // len(names) + 1
            for at in range(0, len(ordinals), step):
                here = (term >= at) & (term < at + step)
                table = np.zeros((min(step, len(ordinals) - at), len(names)), np.int64)
                table[term[here] - at, source[here]] = counts[here]
                p, q = shares(table, size), shares(table.sum(1), all_sizes[lang])
                for i in range(len(names)):
                    d = p[:, i : i + 1] - p
                    apart[i] += (d * d // p).sum(0)
                    more = np.flatnonzero((table[:, i] > 0) & (p[:, i] > q))
                    value = (p[more, i] - q[more]) ** 2 // q[more]
                    found = np.concatenate([best[i], np.stack([value, more + at], 1)])
                    best[i] = found[np.lexsort((found[:, 1], -found[:, 0]))[:top]]
            for i, name in enumerate(names):
                n, at = len(names), best[i][:, 1]
                items = pa.concat_arrays([pa.array(names, pa.string()), words.take(pa.array(first[at]))])
                values, places = np.concatenate([apart[i], best[i][:, 0]]), np.concatenate([np.full(n, -1), ordinals[at]])
                fixed = [pa.array([x] * len(items), pa.string()) for x in (lang, name)]
                out.append(pa.table([*fixed, items, pa.array(values), pa.array(places)], ["lang", "source", "item", "value", "ordinal"]))
        return pa.concat_tables(out)

    return uses.groupBy("part").applyInArrow(of_range, "lang string, source string, item string, value bigint, ordinal bigint")


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """Compare the sources of each language by their shares ``p`` of the kept terms,
    with ``(p - q)^2 / q`` as the divergence of a share from another.

    Rows of part ``pair`` have the divergence of a source from each other source of
    its language, summed over all kept terms. Rows of part ``term`` have the ``top``
    terms that a source uses more than its language, with their divergence. Both are
    ranked, equal values by item. Null languages, sources and texts are empty ones;
    repeated rows count each time. The result has a row for every two sources of a
    language, so their sizes fit the driver wherever the result fits a table."""
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = kept_terms(docs, least_docs)
    uses = stored(recount(docs, kept), "term-counts")
    occurrences = uses.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    vocabulary = uses.groupBy("lang").agg(F.count_distinct("ordinal").alias("terms"))
    groups = stored(docs.select("lang", "source").distinct(), "sources")
    sizes: dict[str, dict[str, int]] = {}
    all_sizes: dict[str, int] = {}
    for r in groups.join(occurrences, ["lang", "source"], "left").join(vocabulary, "lang", "left").orderBy("lang", "source").collect():
        n, terms_kept = r["n"] or 0, r["terms"] or 0
        sizes.setdefault(r["lang"], {})[r["source"]] = n + terms_kept
        all_sizes[r["lang"]] = all_sizes.get(r["lang"], terms_kept) + n

    found = stored(compare(uses, sizes, all_sizes, top), "divergences")
    sums = found.where("ordinal < 0").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = groups.join(groups.withColumnRenamed("source", "item"), "lang").where("source != item")
    pairs = others.join(sums, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0)))
    in_pairs = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    in_terms = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal")
    best = found.where("ordinal >= 0").withColumn("rank", F.row_number().over(in_terms)).where(F.col("rank") <= top)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (
        pairs.withColumn("rank", F.row_number().over(in_pairs)).withColumn("part", F.lit("pair")).select(*columns).unionByName(best.withColumn("part", F.lit("term")).select(*columns))
    )


def source_divergence_audit(spark: SparkSession, tables_root: str) -> DataFrame:
    """Divergence of all sources in the documents table."""
    return source_divergence(read_table(spark, tables_root, "documents"))
