"""Quality classifier: labelled neighbours in a latent-semantic space vote.

The terms of a text are its character trigrams, hashed and weighted by inverse
document frequency, and one that tells how often its word pairs repeat. They are
projected on the leading singular vectors of a labelled sample. The labelled vectors
are broadcast (their number is a parameter, so their size is bounded); every document
is compared with all of them by blocked matrix products, and the nearest vote with
their similarity as weight.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.text import utf8
from tidepool.sources.tables import read_table

TERMS = 2048
REPEAT_BINS = 8
BLOCK = 1024

_word_key = partial(xxhash.xxh64_intdigest, seed=0)


def term_counts(text: bytes) -> np.ndarray:
    """Counts of the text's character trigrams, hashed to ``TERMS`` bins, then
    a 1 in one of ``REPEAT_BINS`` for the share of its word pairs that are
    distinct. The text is read between spaces, so that short texts have terms."""
    words = text.split()
    keys = np.fromiter(map(_word_key, words), np.uint64, len(words))
    share = len(np.unique(keys[:-1] * np.uint64(0x9E3779B97F4A7C15) + keys[1:])) / (len(words) - 1) if len(words) > 1 else 1
    b = np.frombuffer(b" " + text + b"  ", np.uint8).astype(np.uint32)
    h = (b[:-2] * np.uint32(0x9E3779B1)) ^ (b[1:-1] * np.uint32(0x85EBCA77)) ^ (b[2:] * np.uint32(0xC2B2AE3D))
    counts = np.bincount((h * np.uint32(0x27D4EB2F)) >> np.uint32(21), minlength=TERMS + REPEAT_BINS)
    counts[TERMS + min(int(share * REPEAT_BINS), REPEAT_BINS - 1)] = 1
    return counts


def weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Term vectors: trigrams by their weight, scaled to length 1, then the term for
    repetition, which weighs as much as all trigrams."""
    x = np.log1p(counts[:, :TERMS].astype(np.float32)) * weights
    return np.hstack([x / np.linalg.norm(x, axis=1, keepdims=True), counts[:, TERMS:].astype(np.float32)])


@dataclass
class NeighbourVote:
    """Labelled latent vectors and what maps a text into their space."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def latent(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors in the latent space."""
        x = weighted(counts, self.weights) @ self.axes
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled vectors, by similarity."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        near = self.latent(counts) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        at = np.argpartition(-near, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(near, at, 1).astype(float), 1e-6) ** 4
        return np.clip((votes * self.labels[at]).sum(1) / votes.sum(1), 0, 1)


def fit(docs: DataFrame, labels: DataFrame, sample_size: int = 4000, dims: int = 64, neighbours: int = 15) -> NeighbourVote:
    """Learn from at most ``sample_size`` labelled documents (0 and 1 in
    ``labels.quality``), chosen by the hash of their id whatever their label, so
    that the voters keep the ratio of the labels. One row of each id is read. Ids
    that repeat with different labels count as label 0; other labels and null ids are left out.
    Without any labelled text every score is 0.5."""

    @F.arrow_udf("binary")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array([term_counts(t).astype(np.uint32).tobytes() for t in utf8(texts)], pa.binary())

    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("label"))
    sample = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size))
    texts = docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "label", counted("text").alias("counts"))
    one_each = texts.groupBy("doc_id", "label").agg(F.min("counts").alias("counts"))
    rows = sorted(one_each.select("label", "counts").toArrow().to_pylist(), key=lambda r: (r["label"], r["counts"]))
    if not rows:
        return NeighbourVote(np.ones(TERMS), np.eye(TERMS + REPEAT_BINS, 1), np.zeros((0, 1)), np.zeros(0), neighbours)
    counts = np.stack([np.frombuffer(r["counts"], np.uint32) for r in rows])
    weights = np.log((1 + len(rows)) / (1 + (counts[:, :TERMS] > 0).sum(0))).astype(np.float32) + 1
    x = weighted(counts, weights)
    _, axes = np.linalg.eigh(x.T @ x)
    model = NeighbourVote(weights, np.ascontiguousarray(axes[:, ::-1][:, :dims]), np.zeros(0), np.array([r["label"] for r in rows], float), neighbours)
    model.vectors = model.latent(counts)
    return model


def quality_score(model: NeighbourVote, spark: SparkSession):
    """A column function: text to the score of label 1, between 0 and 1."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for i in range(0, len(texts), BLOCK):
            out.append(shared.value.scores(np.stack([term_counts(t) for t in utf8(texts[i : i + BLOCK])])))
        return pa.array(np.concatenate(out))

    return score


def fold(doc_id: F.Column, folds: int) -> F.Column:
    """Fold of a document, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds))


def quality_classifier(spark: SparkSession, tables_root: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document. A fifth of the ids is held out of training;
    a null id is not held out and its label is not used."""
    docs = read_table(spark, tables_root, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_root, "labels").where(fold(F.col("doc_id"), 5) != 0)
    score = quality_score(fit(docs, labels), spark)
    return docs.select(
        "doc_id", F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"), score("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
