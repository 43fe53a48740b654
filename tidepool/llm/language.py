"""Language identification by sparse logistic regression on character n-grams.

A text becomes TF-IDF weights of its hashed character n-grams. One linear model
per language, joined by a softmax, is trained on them by the follow-the-
regularised-leader rule: an elastic net keeps the weights of n-grams that tell
little at exactly zero. A fifth of the sample stays out of training and sets the
temperature that makes the scores match how often the model is right.

The sample that trains the model is bounded and taken in turn from all languages,
so that a rare language is learned beside a frequent one. Every text is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.llm.quality import fold
from tidepool.sources.tables import read_table

TERMS = 1 << 14
LONGEST = 3
RATE, SMOOTHING, L1, L2 = 0.5, 1.0, 0.1, 0.02
PASSES = 3
UNKNOWN = "und"


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the text's character n-grams (of one to ``LONGEST`` characters,
    lower-cased, hashed to ``TERMS`` values) and the logarithm of their counts."""
    c = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    h, counts = np.zeros(len(c), np.uint32), np.zeros(TERMS, np.int64)
    for n in range(min(LONGEST, len(c))):
        h = (h[: len(c) - n] ^ c[n:]) * np.uint32(0x9E3779B1)
        h ^= h >> np.uint32(15)
        counts += np.bincount(h % np.uint32(TERMS), minlength=TERMS)
    terms = np.flatnonzero(counts)
    return terms.astype(np.int32), 1 + np.log(counts[terms]).astype(np.float32)


def softmax(x: np.ndarray) -> np.ndarray:
    """Probabilities along the last axis."""
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


@dataclass
class LanguageModel:
    """Weights of every n-gram for every language, with the last row for none."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the weights and the text's values there: a vector of length one
        and a constant."""
        x = counts * self.idf[terms]
        x /= max(np.sqrt(x @ x), 1e-9)
        return np.append(terms, TERMS), np.append(x, np.float32(1))

    def sums(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        rows, x = self.features(terms, counts)
        return x @ self.weights[rows]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text
        without letters."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        chances = softmax(self.sums(*ngrams(text)) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def train(rows: list[tuple[str, np.ndarray, np.ndarray]]) -> LanguageModel:
    """Fit on rows of language, n-grams and counts."""
    languages = sorted({r[0] for r in rows})
    idf = np.zeros(TERMS, np.float32)
    for _, terms, _ in rows:
        idf[terms] += 1
    idf = np.log((1 + len(rows)) / (1 + idf)).astype(np.float32) + 1
    model = LanguageModel(languages, idf, np.zeros((TERMS + 1, len(languages)), np.float32))
    if not rows:
        return model
    examples = [(languages.index(name), *model.features(terms, counts)) for name, terms, counts in rows]
    held, taught = examples[::5], [e for i, e in enumerate(examples) if i % 5] or examples
    z, squares = np.zeros_like(model.weights), np.zeros_like(model.weights)

    def weights(z: np.ndarray, squares: np.ndarray) -> np.ndarray:
        pull = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -pull / ((SMOOTHING + np.sqrt(squares)) / RATE + L2)

    for _ in range(PASSES):
        for label, at, x in taught:
            own_z, own_squares = z[at], squares[at]
            w = weights(own_z, own_squares)
            error = softmax(x @ w)
            error[label] -= 1
            grad = x[:, None] * error
            total = own_squares + grad * grad
            z[at] = own_z + grad - (np.sqrt(total) - np.sqrt(own_squares)) / RATE * w
            squares[at] = total
    model.weights = weights(z, squares)
    sums = np.array([x @ model.weights[at] for _, at, x in held]).reshape(len(held), len(languages))
    labels = np.array([label for label, _, _ in held], int)
    # As if one example more were of any language, so that a few right answers do
    # not make the model certain.
    doubt = 1 / (len(held) + 1)

    def loss(temperature: float) -> float:
        logs = np.log(softmax(sums / temperature) + 1e-12)
        return -((1 - doubt) * logs[np.arange(len(held)), labels].sum() + doubt * logs.mean(1).sum())

    model.temperature = min(np.geomspace(0.05, 20, 120).tolist(), key=loss)
    return model


@F.arrow_udf(T.StructType().add("terms", T.BinaryType()).add("counts", T.BinaryType()))
def _ngram_column(texts: pa.Array) -> pa.Array:
    rows = [[v.tobytes() for v in ngrams(t.as_py())] for t in texts]
    return pa.array([{"terms": a, "counts": b} for a, b in rows], pa.struct([("terms", pa.binary()), ("counts", pa.binary())]))


def fit(docs: DataFrame, per_language: int = 1000, sample_size: int = 6000) -> LanguageModel:
    """Learn from ``docs(text, lang)``: at most ``per_language`` texts of each
    language and ``sample_size`` in all, chosen by their hash. Rows without text or
    language teach nothing, equal rows count once. Without any row every
    prediction is ``und``."""
    rows = docs.where("trim(text) != '' and lang is not null").select("text", "lang", F.xxhash64("text", "lang").alias("key"))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    sample = rows.groupBy("lang", "key").agg(F.lit(1)).select("lang", "key", turn.alias("turn")).where(F.col("turn") <= per_language)
    sample = sample.orderBy("turn", "key").limit(sample_size).select("key")
    taken = rows.join(F.broadcast(sample), "key").dropDuplicates(["key"])
    found = taken.select("key", "lang", _ngram_column("text").alias("f")).toArrow().to_pylist()
    found.sort(key=lambda r: r["key"])
    return train([(r["lang"], np.frombuffer(r["f"]["terms"], np.int32), np.frombuffer(r["f"]["counts"], np.float32)) for r in found])


def language_column(model: LanguageModel, spark: SparkSession):
    """A column function: text to ``lang`` and ``score``."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang string, score double>")
    def language(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    return language


def identify_languages(spark: SparkSession, tables_root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the ids. A row
    without id is not held out and teaches nothing."""
    docs = read_table(spark, tables_root, "documents").select("doc_id", "text", "lang")
    part = fold(F.col("doc_id"), 4)
    language = language_column(fit(docs.where(part != 2).select("text", "lang")), spark)
    return docs.select("doc_id", F.coalesce(part == 2, F.lit(False)).alias("held_out"), language("text").alias("l")).select(
        "doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score"
    )
