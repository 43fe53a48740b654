"""Prepare a document corpus for training, stage by stage.

Each stage is a function of ``(spark, docs, sf_dir)``: the session, the
documents that the stage before kept, and the folder of the tables. ``run``
applies them in order to the table ``documents`` and stores each result in the
session's shared work folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidepool.llm import bpe, contamination, lines, quality, simhash
from tidepool.session import stored
from tidepool.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    texts = read_table(spark, sf_dir, "documents")
    score = quality.quality_score(quality.fit(texts, read_table(spark, sf_dir, "labels")), spark)
    return docs.select(*COLUMNS).where(score("text") >= 0.3)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the lines that an earlier document has."""
    return lines.drop_repeated_lines(docs.select(*COLUMNS)).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_per_group(docs.select(*COLUMNS), shingle=3, max_bits=2)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of benchmark items."""
    return contamination.decontaminate(docs.select(*COLUMNS), read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document instead of its text."""
    return bpe.tokenize(docs.select(*COLUMNS), os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))


STAGES = [
    ("quality", keep_good_quality),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", cut_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokenized corpus made from the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
