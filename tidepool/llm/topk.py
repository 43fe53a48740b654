"""Exact top-k search by inner product, column by column.

Vectors lie in blocks of vertical layout, one row per dimension. A query adds
up its products with a block a few dimensions at a time. What the remaining
dimensions can still add is bounded by the remaining lengths of both vectors;
candidates that cannot reach the k-th best lower bound any more are dropped and
the survivors compacted, so later dimensions touch fewer columns.

Queries and candidates meet as blocks: each pair of blocks is one task's work
and yields at most k rows per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.session import stored
from tidepool.sources.tables import read_table

BLOCK = 4096
STEP = 16
LONGEST = float(1 << 62)


def best(block: np.ndarray, ids: np.ndarray, rest: np.ndarray, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best columns of ``block`` for ``query``, ties
    to smaller ids. ``rest[i]``: lengths of the columns from dimension
    ``i * STEP`` on."""
    alive = np.flatnonzero(ids != own)
    score = np.zeros(len(alive), block.dtype)
    for i, at in enumerate(range(0, len(query), STEP)):
        score = score + query[at : at + STEP] @ (block[at : at + STEP] if len(alive) == len(ids) else block[at : at + STEP, alive])
        if len(alive) > k and at + STEP < len(query):
            tail = query[at + STEP :].astype(float)
            # Rounded up, so that rounding never drops a candidate.
            slack = np.sqrt(tail @ tail) * rest[i + 1, alive] * (1 + 1e-9) + 1e-6 * (1 + np.abs(score.astype(float)))
            floor = np.partition(score - slack, len(alive) - k)[len(alive) - k]
            stays = score + slack >= floor
            alive, score = alive[stays], score[stays]
    order = np.lexsort((ids[alive], -score))[:k]
    return ids[alive[order]], score[order]


def top_k(vectors: DataFrame, is_query: F.Column, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score`` of each query's ``k`` best
    rows of ``vectors(vec_id long, vector array<long>)``, itself left out.

    A ``vec_id`` counts once, with the smallest of its vectors; null ids and
    null vectors take no part; shorter vectors are filled up with zeros. Sums
    beyond 64 bits are refused with an error.
    """
    rows = vectors.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    rows = stored(rows.withColumn("is_query", is_query), "vectors")
    size = rows.agg(F.count("*"), F.coalesce(F.count_if("is_query"), F.lit(0)), F.max(F.size("vector"))).first()
    dims = size[2] or 0
    schema = "query_id bigint, vec_id bigint, score bigint"

    def packed(part: DataFrame, count: int, name: str) -> DataFrame:
        blocks = count // BLOCK + 1
        pack = F.collect_list(F.struct("vec_id", "vector"))
        return part.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(f"{name}_block")).agg(pack.alias(name))

    def matrix(side) -> tuple[np.ndarray, np.ndarray]:
        """Ids and columns of a packed block."""
        rows = side.values
        ids, vectors = rows.field("vec_id").to_numpy(), rows.field("vector")
        lengths = vectors.value_lengths().to_numpy()
        out = np.zeros((dims, len(ids)), np.int64)
        column = np.repeat(np.arange(len(ids)), lengths)
        out[np.arange(len(column)) - np.repeat(np.cumsum(lengths) - lengths, lengths), column] = vectors.flatten().to_numpy()
        return ids, out

    def search(batches):
        for batch in batches:
            for i in range(len(batch)):
                (own, queries), (ids, block) = (matrix(batch.column(c)[i]) for c in (0, 1))
                squares = np.concatenate([np.cumsum(block[::-1].astype(float) ** 2, axis=0)[::-1], np.zeros((1, len(ids)))])
                rest = np.sqrt(squares[[*range(0, dims, STEP), dims]])
                reach = np.sqrt((queries.astype(float) ** 2).sum(0).max(initial=0)) * rest[0].max(initial=0)
                if reach >= LONGEST:
                    raise OverflowError("inner products of these vectors do not fit 64 bits")
                if reach < 1 << 52:  # floats hold such sums exactly and multiply faster
                    queries, block = queries.astype(float), block.astype(float)
                found = [(q, *best(block, ids, rest, v, q, k)) for q, v in zip(own.tolist(), queries.T)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)),
                        pa.array(np.concatenate([f[1] for f in found])),
                        pa.array(np.concatenate([f[2] for f in found]).astype(np.int64)),
                    ],
                    ["query_id", "vec_id", "score"],
                )

    queries = packed(rows.where("is_query"), size[1], "queries")
    candidates = packed(rows, size[0], "candidates")
    copies = F.explode(F.expr(f"sequence(0L, {size[1] // BLOCK}L)"))
    pairs = candidates.withColumn("queries_block", copies).join(queries, "queries_block")
    found = pairs.select("queries", "candidates").repartition(size[0] // BLOCK + 1).mapInArrow(search, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_root: str) -> DataFrame:
    """The five best partners of every fiftieth embedding among all others, by
    the inner product of components in steps of 1/256."""
    table = read_table(spark, tables_root, "embeddings")
    exact = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table.where(finite).select("vec_id", F.transform(exact, lambda x: F.floor(x * 256)).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 50 == 0)
