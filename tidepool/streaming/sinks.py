"""Sinks for micro-batch jobs, all safe to replay.

Structured Streaming delivers a micro-batch at least once to ``foreachBatch``:
after a failure the same ``epoch_id`` comes again with the same rows. Every
write here goes to a new folder ``epoch=<id>/attempt=<uuid>``; readers use
only attempts whose write completed (``_SUCCESS``) and, within an epoch,
only one of them. A replay therefore adds no rows, a half-written attempt is
never read.

* :class:`SnapshotTable` keeps only the newest batch (replace semantics);
  :class:`JdbcTable` does the same in a relational database.
* :class:`KeyedLog` is a keyed table as a base plus per-epoch change files;
  readers take the greatest version of each key. A micro-batch writes only
  its own rows, so its cost does not grow with the table, and
  :meth:`KeyedLog.compact` folds the changes so far into a compacted table
  that readers start from.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources import fs


def write_attempt(rows: DataFrame, root: str, epoch_id: int) -> str:
    """Write one attempt of an epoch into its own new folder."""
    path = f"{root.rstrip('/')}/epoch={epoch_id:012d}/attempt={uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(path)
    return path


def committed_epochs(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(epoch, folder of one completed attempt) for every epoch under
    ``root``, oldest first."""
    root = root.rstrip("/")
    out = []
    for name in fs.list_dirs(spark, root):
        if not name.startswith("epoch="):
            continue
        done = [
            a for a in fs.list_dirs(spark, f"{root}/{name}")
            if a.startswith("attempt=") and fs.exists(spark, f"{root}/{name}/{a}/_SUCCESS")
        ]
        if done:
            out.append((int(name.split("=", 1)[1]), f"{root}/{name}/{done[0]}"))
    return sorted(out)


class SnapshotTable:
    """A table replaced by every non-empty micro-batch. Of the batches that
    this object wrote, the newest two stay: readers may still be on the last."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._written: list[str] = []

    def replace(self, rows: DataFrame, epoch_id: int) -> None:
        self._written.append(write_attempt(rows, self.path, epoch_id))
        while len(self._written) > 2:
            fs.delete(self.spark, self._written.pop(0))

    def read(self) -> DataFrame | None:
        """Rows of the newest complete batch, or None before the first one."""
        done = committed_epochs(self.spark, self.path)
        return self.spark.read.parquet(done[-1][1]) if done else None


class KeyedLog:
    """A keyed table kept as a base plus change files, merged on read.

    Each row carries an ``order`` value (any orderable type, typically a
    struct); for each key the row with the greatest order wins, so replays,
    late rows and out-of-order batches resolve the same way. Base rows rank
    below every change.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str], compact_every: int = 50):
        self.compact_every = compact_every
        self.spark, self.path = spark, path.rstrip("/")
        self.keys, self.columns = list(keys), list(columns)

    @property
    def base_path(self) -> str:
        return f"{self.path}/base"

    @property
    def changes_path(self) -> str:
        return f"{self.path}/changes"

    def seed(self, rows: DataFrame) -> None:
        """Write the starting table (once, before the stream starts)."""
        rows.select(*self.keys, *self.columns).write.mode("errorifexists").parquet(self.base_path)

    def write(self, rows: DataFrame, order: Column, epoch_id: int) -> None:
        """Write one micro-batch of changes; a replayed epoch is written as a
        new attempt and read only once. Every ``compact_every`` epochs the
        changes so far are folded, so readers merge a bounded number."""
        write_attempt(rows.select(*self.keys, *self.columns, order.alias("_order")), self.changes_path, epoch_id)
        if (epoch_id + 1) % self.compact_every == 0:
            self.compact()

    def _compacted(self) -> tuple[int, str] | None:
        """(last epoch folded in, folder) of the newest completed compaction."""
        done = []
        for name in fs.list_dirs(self.spark, self.path):
            if name.startswith("compacted-") and fs.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                done.append((int(name.split("-")[1]), f"{self.path}/{name}"))
        return max(done) if done else None

    def _parts(self) -> list[DataFrame]:
        parts = []
        values = F.struct(*[F.col(c) for c in self.columns]).alias("_v")
        compacted = self._compacted()
        since = -1
        if compacted is not None:
            since, folder = compacted
            base = self.spark.read.parquet(folder)
            parts.append(base.select(*self.keys, values, F.col("_src"), F.col("_order").alias("_o")))
        elif fs.exists(self.spark, f"{self.base_path}/_SUCCESS"):
            base = self.spark.read.parquet(self.base_path)
            parts.append(base.select(*self.keys, values, F.lit(0).alias("_src"), F.lit(None).alias("_o")))
        changes = [p for e, p in committed_epochs(self.spark, self.changes_path) if e > since]
        if changes:
            ch = self.spark.read.parquet(*changes)
            parts.append(ch.select(*self.keys, values, F.lit(1).alias("_src"), F.col("_order").alias("_o")))
        return parts

    def read(self) -> DataFrame | None:
        """One row per key: its greatest version. Readers start from the newest
        compaction and merge only the change epochs after it. A partial
        aggregate, so a key with many changes is combined before the shuffle."""
        best = self._merged()
        if best is None:
            return None
        return best.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in self.columns])

    def _merged(self) -> DataFrame | None:
        parts = self._parts()
        if not parts:
            return None
        if len(parts) == 2:
            o_type = parts[1].schema["_o"].dataType
            parts[0] = parts[0].withColumn("_o", F.col("_o").cast(o_type))
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return rows.groupBy(*self.keys).agg(
            F.max_by(F.struct("_v", "_src", "_o"), F.struct("_src", "_o")).alias("_w")
        ).select(*self.keys, F.col("_w._v").alias("_v"), F.col("_w._src").alias("_src"), F.col("_w._o").alias("_o"))

    def compact(self) -> str | None:
        """Fold every committed change epoch into a new folder
        ``compacted-<last epoch>-<id>`` (with each key's winning source and order
        kept, so later changes still compare correctly). Readers switch to it once it
        is complete; nothing is deleted. Returns the folder, or None when
        there is nothing to fold."""
        epochs = committed_epochs(self.spark, self.changes_path)
        if not epochs:
            return None
        last, done = epochs[-1][0], self._compacted()
        if done and done[0] >= last:
            return None
        merged = self._merged()
        out = f"{self.path}/compacted-{last:012d}-{uuid.uuid4().hex[:12]}"
        merged.select(
            *self.keys, *[F.col(f"_v.{c}").alias(c) for c in self.columns], "_src", F.col("_o").alias("_order")
        ).write.mode("errorifexists").parquet(out)
        return out


def write_jdbc(rows: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "overwrite") -> None:
    """Replace (or append to) a relational table through JDBC, the snapshot
    semantics of a relational serving store; the driver jar must be on the
    classpath."""
    rows.write.jdbc(url, table, mode=mode, properties=properties)


@dataclass(frozen=True)
class JdbcTable:
    """A relational table replaced by every non-empty micro-batch. A replayed
    batch replaces the table with the same rows."""

    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)

    def replace(self, rows: DataFrame, epoch_id: int) -> None:
        write_jdbc(rows, self.url, self.table, self.properties)
