"""Ordered scans within a key that stay parallel when one key is huge.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task. On the topic one pin key (or one topic partition) can carry a large
share of all messages, so that task would do a large share of the job alone.

These helpers split each key's ordered rows into *blocks* (a caller-chosen
column that rises with the order, such as an offset range, or the even ranges
that :func:`in_even_blocks` makes). Each block is scanned by its own window, a one-row-per-block summary is
scanned per key to carry values across block borders, and the two are joined
back. The per-key window then only sees one row per block, and the heavy work
is spread over (key, block) groups.

The block column must be monotone in the order: every row of block ``b`` sorts
before every row of block ``b + 1`` within the same key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import stored

_BLOCK = "_block"


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def in_even_blocks(df: DataFrame, order: Sequence[str], name: str = "block") -> DataFrame:
    """``df`` with a block column of about equally many rows a block, however
    its keys and times are spread. ``order`` starts with the keys. The rows are
    stored, because another run could draw the borders elsewhere."""
    ranged = df.repartitionByRange(*_cols(order))
    return stored(ranged.withColumn(name, F.spark_partition_id()), "ordered-rows")


def offset_block(offset: str, size: int = 1 << 20) -> Column:
    """Fixed-size offset ranges, a block column for offset-ordered keys."""
    return F.floor(F.col(offset) / F.lit(size))


def with_neighbors(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column | str,
    value: str,
    prev_name: str | None = None,
    next_name: str | None = None,
    position_name: str | None = None,
    count_name: str | None = None,
) -> DataFrame:
    """Add the previous and/or next row's ``value`` within each key, the
    1-based position of the row in its key, following ``order``, and the
    number of rows of its key.

    The previous and next values are wrapped in a one-field struct ``v`` so a
    missing neighbour (NULL struct) is told apart from a NULL value.

    ``block`` may name a column of ``df``; it is then kept in the output, and
    a later scan over the same column reuses this one's partitioning instead
    of shuffling again.
    """
    keys, order = list(keys), list(order)
    blk = block if isinstance(block, str) else _BLOCK
    d = df if isinstance(block, str) else df.withColumn(_BLOCK, block)
    ordered = F.struct(*_cols(order))
    boxed = F.struct(F.col(value).alias("v"))
    w_in = Window.partitionBy(*keys, blk).orderBy(*_cols(order))
    d = (
        d.withColumn("_box", boxed)
        .withColumn("_prev_in", F.lag("_box").over(w_in))
        .withColumn("_next_in", F.lead("_box").over(w_in))
        .withColumn("_pos_in", F.row_number().over(w_in))
    )
    blocks = d.groupBy(*keys, blk).agg(
        F.min_by("_box", ordered).alias("_first"),
        F.max_by("_box", ordered).alias("_last"),
        F.count(F.lit(1)).alias("_rows"),
    )
    w_b = Window.partitionBy(*keys).orderBy(blk)
    blocks = blocks.select(
        *keys,
        blk,
        F.lag("_last").over(w_b).alias("_prev_block"),
        F.lead("_first").over(w_b).alias("_next_block"),
        F.coalesce(
            F.sum("_rows").over(w_b.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
        F.sum("_rows").over(Window.partitionBy(*keys)).alias("_key_rows"),
    )
    out = d.join(blocks, [*keys, blk])
    adds = {}
    if prev_name:
        adds[prev_name] = F.coalesce("_prev_in", "_prev_block")
    if next_name:
        adds[next_name] = F.coalesce("_next_in", "_next_block")
    if position_name:
        adds[position_name] = (F.col("_before") + F.col("_pos_in")).cast("long")
    if count_name:
        adds[count_name] = F.col("_key_rows").cast("long")
    out = out.withColumns(adds) if adds else out
    temporary = ["_box", "_prev_in", "_next_in", "_pos_in", "_prev_block", "_next_block", "_before", "_key_rows"]
    return out.drop(*temporary, *([] if isinstance(block, str) else [_BLOCK]))


def with_prior_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    value: str,
    name: str,
) -> DataFrame:
    """Add the greatest ``value`` among earlier rows of the same key (NULL for
    the first row of a key)."""
    keys, order = list(keys), list(order)
    d = df.withColumn(_BLOCK, block)
    w_in = Window.partitionBy(*keys, _BLOCK).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_max_in", F.max(value).over(w_in))
    blocks = d.groupBy(*keys, _BLOCK).agg(F.max(value).alias("_block_max"))
    w_b = Window.partitionBy(*keys).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*keys, _BLOCK, F.max("_block_max").over(w_b).alias("_max_before"))
    out = d.join(blocks, [*keys, _BLOCK])
    return out.withColumn(name, F.greatest("_max_in", "_max_before")).drop("_max_in", "_max_before", _BLOCK)
