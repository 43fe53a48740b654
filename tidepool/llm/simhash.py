"""SimHash near-duplicates, found exactly with vantage-point trees.

Each text gets a 64-bit fingerprint of its word shingles. Equal fingerprints
are one point. The points are cut into shards by the top of a vantage-point
tree: a point goes left or right by its Hamming distance from the node's
vantage point. By the triangle bound a partner within ``max_bits`` can only lie
across a border that is at most ``max_bits`` away, so a point also visits the
shards on the far side of such borders, and no link is missed. Inside a shard
the same cuts go on down to small blocks, which are compared outright.

A shard returns a spanning forest of its links, not all pairs, so a group of
copies costs as many edges as it has members.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.components import components, spanning_edges
from tidepool.llm.text import spaced_words, utf8
from tidepool.session import stored
from tidepool.sources.tables import read_table

SHARD_POINTS = 8192
SAMPLE = 4096
MAX_LEVELS = 12
LEAF = 256

_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the text's shingles: a bit is set when more than half of
    their hashes have it. A text shorter than a shingle is one shingle, a text
    without words has fingerprint 0."""
    words = spaced_words(text)
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    text, n = b" ".join(words), min(shingle, len(words))
    spans = zip(starts[: len(words) - n + 1].tolist(), (ends[n - 1 :] - 1).tolist())
    hashes = np.array([_hash(text[s:e]) for s, e in spans], np.uint64)
    bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        part = hashes[i : i + 65536]
        bits += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(bits * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_column(shingle: int):
    """A column function: text to its fingerprint as a long."""

    @F.arrow_udf("bigint")
    def column(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle) for t in utf8(texts)], pa.int64())

    return column


def distance(points: np.ndarray, vantage: np.ndarray) -> np.ndarray:
    """Hamming distances."""
    return np.bitwise_count(points ^ vantage).astype(np.int16)


def tree_top(sample: np.ndarray, levels: int) -> list[tuple[np.uint64, int]]:
    """Vantage point and radius of each inner node, in heap order."""
    nodes, parts = [], [sample]
    for i in range(2**levels - 1):
        part = parts[i] if len(parts[i]) else sample
        vantage = part[0]
        d = distance(part, vantage)
        radius = int(np.median(d[1:])) if len(d) > 1 else 32
        nodes.append((vantage, radius))
        parts += [part[d <= radius], part[d > radius]]
    return nodes


def route(points: np.ndarray, nodes: list[tuple[np.uint64, int]], max_bits: int):
    """Yield ``(shard, rows, home)``: the rows of ``points`` that belong to a
    shard or visit it, and which of them belong to it."""
    stack = [(0, np.arange(len(points)), np.ones(len(points), bool))]
    while stack:
        node, rows, home = stack.pop()
        if node >= len(nodes):
            yield node - len(nodes), rows, home
            continue
        vantage, radius = nodes[node]
        d = distance(points[rows], vantage)
        near, far = d <= radius + max_bits, d > radius - max_bits
        stack.append((2 * node + 1, rows[near], home[near] & (d[near] <= radius)))
        stack.append((2 * node + 2, rows[far], home[far] & (d[far] > radius)))


def close_pairs(points: np.ndarray, home: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning edges, as row numbers, of the links between distinct points of
    which at least one is at home here."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    stack = [(np.flatnonzero(home), np.arange(len(points)))]
    while stack:
        own, seen = stack.pop()
        if len(own) > LEAF:
            vantage = points[own[len(own) // 2]]
            d, e = distance(points[own], vantage), distance(points[seen], vantage)
            radius = int(np.median(d))
            if d.max() == radius:
                radius -= 1
            stack.append((own[d <= radius], seen[e <= radius + max_bits]))
            stack.append((own[d > radius], seen[e > radius - max_bits]))
            continue
        for i in range(0, len(seen) if len(own) else 0, 4096):
            block = seen[i : i + 4096]
            apart = np.bitwise_count(points[block][:, None] ^ points[own][None, :])
            x, y = np.nonzero((apart <= max_bits) & (apart > 0))
            if len(x):
                found.append(spanning_edges(block[x], own[y]))
    return spanning_edges(*(np.concatenate(side) for side in zip(*found)))


def links(points: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect exactly the ids whose points are linked
    by steps of at most ``max_bits``. ``points``: distinct ``id`` and distinct
    ``fingerprint``. At most ``SAMPLE`` points shape the tree."""
    levels = min(MAX_LEVELS, max(0, int(np.ceil(np.log2(max(1, points.count()) / SHARD_POINTS)))))
    sample = points.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).toArrow()["fingerprint"].to_numpy()
    nodes = tree_top(sample.view(np.uint64), levels) if levels else []

    def routed(batches):
        for batch in batches:
            ids, prints = (batch.column(i).to_numpy() for i in (0, 1))
            for shard, rows, home in route(prints.view(np.uint64), nodes, max_bits):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), shard, np.int32)), pa.array(ids[rows]), pa.array(prints[rows]), pa.array(home)],
                    ["shard", "id", "fingerprint", "home"],
                )

    def linked(shard: pa.Table) -> pa.Table:
        ids = shard["id"].to_numpy()
        prints = shard["fingerprint"].to_numpy().view(np.uint64)
        a, b = close_pairs(prints, shard["home"].to_numpy(), max_bits)
        return pa.table({"a": ids[a], "b": ids[b]})

    return (
        points.select("id", "fingerprint")
        .mapInArrow(routed, "shard int, id bigint, fingerprint bigint, home boolean")
        .groupBy("shard")
        .applyInArrow(linked, "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long), ``component_id``, the smallest id that can
    be reached over texts at most ``max_bits`` apart, and ``text_hash`` for every row.
    A row without an id gets the component of its exact copies, or null."""
    text_hash = F.xxhash64("text").alias("text_hash")
    prints = stored(docs.select("doc_id", text_hash, fingerprint_column(shingle)("text").alias("fingerprint")), "fingerprints")
    points = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where("id is not null"), "points")
    # Linked by fingerprint: different texts may share an id.
    roots = components(links(points.select(F.col("fingerprint").alias("id"), "fingerprint"), max_bits))
    rooted = stored(points.join(roots, points["fingerprint"] == roots["node"], "left").select("fingerprint", "id", F.coalesce("root", "fingerprint").alias("root")), "rooted")
    of_print = rooted.join(rooted.groupBy("root").agg(F.min("id").alias("component_id")), "root").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint", "left").select("doc_id", "fingerprint", "component_id", "text_hash")


def one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` without the near-duplicates of a document with a smaller id.
    Of rows with one id and fingerprint one stays; rows without an id all stay.
    Fingerprints are computed once; what goes is found by id and text hash, so the
    texts that stay need no shuffle where the copies are few. Columns of any name
    are passed on."""
    found = stored(near_duplicates(docs, shingle, max_bits).where("doc_id is not null"), "groups")
    first = found.groupBy("doc_id", "fingerprint").agg(F.min("text_hash").alias("first_hash"), F.count("*").alias("rows"))
    keyed = found.join(first.where("rows > 1"), ["doc_id", "fingerprint"], "left")
    gone = keyed.where("doc_id != component_id or text_hash != first_hash").select("doc_id", "text_hash").distinct()
    again = keyed.where("doc_id = component_id and text_hash = first_hash").select("doc_id", "text_hash").distinct()

    def among(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        return rows.join(keys, (rows["doc_id"] == keys["doc_id"]) & (F.xxhash64(rows["text"]) == keys["text_hash"]), how)

    kept = among(docs, gone, "left_anti")
    return among(kept, again, "left_anti").unionByName(among(kept, again, "left_semi").dropDuplicates(["doc_id", "text"]))


def simhash_groups(spark: SparkSession, tables_root: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, two bits."""
    found = near_duplicates(read_table(spark, tables_root, "documents").select("doc_id", "text"), 3, 2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
