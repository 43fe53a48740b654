"""Shared test helpers: where the tables are, and rows in comparable form."""

import datetime as dt
import os
from pathlib import Path

import pyarrow.parquet as pq

from tidepool.session import local_session

def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


# The table sets the tests run on: the regular small tables and, where it is
# present, the copy with nulls, repeated rows and repeated keys.
DATASETS = ["sf0.01"] + (["odd"] if (data_root() / "odd").is_dir() else [])


def make_session():
    s = local_session("tidepool-tests", cores="4", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    return s


def naive_utc(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def table_rows(tables: Path, name: str) -> list[dict]:
    rows = pq.read_table(tables / f"{name}.parquet").to_pylist()
    return [{k: naive_utc(v) for k, v in r.items()} for r in rows]


def spark_rows(df) -> list[tuple]:
    return [tuple(naive_utc(v) for v in r) for r in df.collect()]
