"""Small file-system queries through Hadoop's FileSystem API, so the same code
works on local disk, HDFS and object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file unless it exists."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        fs.create(p).close()


def move_into_place(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder that the caller has just written. ``target`` must not exist."""
    fs, p = _fs(spark, source)
    goal = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    fs.mkdirs(goal.getParent())
    if fs.exists(goal) or not fs.rename(p, goal):
        raise FileExistsError(f"cannot move {source} to {target}")


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote, with what is in it."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def count_files(spark: SparkSession, path: str) -> int:
    """Number of entries of a folder."""
    fs, p = _fs(spark, path)
    return len(fs.listStatus(p))
