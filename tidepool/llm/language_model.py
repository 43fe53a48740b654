"""Language-model scores from a log-bilinear neural model.

The model predicts the class of a word from the two words before it: each has
an embedding per position, their sum is matched with the embedding of every
class. Every word with ``OWN_COUNT`` occurrences is a class of its own, so the
model grows with the vocabulary; rarer words share classes by their last bytes
and are told apart inside a class by their counts. Training uses
noise-contrastive estimation in every task on its own documents, and the changes
of the tasks are averaged after each slice of the corpus.

Classes of similar frequency form groups with embeddings of their own. A
probability is that of the group times that of the class in its group, so every
token gets a normalised one without a sum over the whole vocabulary.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.text import spaced_words, utf8
from tidepool.session import stored
from tidepool.sources.tables import read_table

OWN_COUNT = 100
LEAST_OWN = 1000
ENDINGS = 64
KNOWN_WORDS = 1 << 18
COUNTED_AT_ONCE = 500_000
DIMS = 32
BATCH = 1024
NOISE = 128
RATE = 0.05
SLICES = 3
WIDTH = 4
TASK_TOKENS = 4_000_000
CLASS_TOKENS = 150
END = b""
PRIOR = 0.1
PART_ROWS = 256
SCORED_AT_ONCE = 1 << 17


class Classes(dict):
    """Class of each of the ``own`` words; other words have one by their ending."""

    own = 0

    def __missing__(self, word: bytes) -> int:
        return self.own + zlib.crc32(word[-2:]) % ENDINGS


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all texts; the end of a text is an empty word."""

    def count(batches):
        seen: Counter = Counter()

        def rows():
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in utf8(batch.column(0)):
                seen.update(spaced_words(text))
                seen[END] += 1
                if len(seen) > COUNTED_AT_ONCE:
                    yield rows()
                    seen.clear()
        yield rows()

    return docs.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Corpus totals, and the counts of the most frequent words."""

    tokens: int
    words: int
    counts: dict[bytes, int]
    classes: Classes
    class_mass: np.ndarray


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The words that come to the driver are the ``KNOWN_WORDS`` most frequent
    ones and all with ``OWN_COUNT`` occurrences. The latter, and at least the
    first ``LEAST_OWN``, are classes. ``class_mass`` covers all words of the corpus."""
    tokens, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    levels = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).limit(KNOWN_WORDS).collect()
    cut, total = 1 << 62, 0
    for level in levels:
        total += level["words"]
        if total > KNOWN_WORDS:
            break
        cut = level["n"]
    cut = min(cut, OWN_COUNT)
    top = sorted(((r["n"], bytes(r["word"])) for r in counts.where(F.col("n") >= cut).collect()), key=lambda r: (r[1] != END, -r[0], r[1]))
    known = {word: n for n, word in top}
    own = [END, *(w for w in known if w != END)]
    own = own[: max(LEAST_OWN, sum(n >= OWN_COUNT for n in known.values()))]
    mass = np.zeros(len(own) + ENDINGS)
    ending = F.pmod(F.crc32(F.expr("substring(word, -2, 2)")), F.lit(ENDINGS))
    for r in counts.groupBy(ending.cast("int").alias("ending")).agg(F.sum(F.col("n") + PRIOR).alias("mass")).collect():
        mass[len(own) + r["ending"]] = r["mass"]
    classes = Classes()
    classes.own = len(own)
    for i, word in enumerate(own):
        if word in known:
            mass[classes[word]] -= known[word] + PRIOR
        mass[i] = known.get(word, 0) + PRIOR
    classes.update({word: i for i, word in enumerate(own)})
    # Each ending also holds the words never seen, with the mass of one prior.
    mass[len(own) :] = np.maximum(mass[len(own) :], 0) + PRIOR
    mass = np.maximum(mass, 1e-9)
    return Vocabulary(tokens, words, known, classes, mass)


def row_sums(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct row numbers in order, each with the sum of its ``values``, which are
    added in pairs, as complex numbers: that takes half the time."""
    order = np.argsort(rows)
    rows = rows[order]
    first = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
    return rows[first], np.add.reduceat(values.take(order, 0).view(np.complex64), first, axis=0).view(np.float32)


def log_shares(scores: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Log of the softmax of each row at one place; ``scores`` is used up."""
    scores -= scores.max(1, keepdims=True)
    picked = scores[np.arange(len(at)), at]
    return picked - np.log(np.exp(scores, out=scores).sum(1))


class LogBilinear:
    """Parameters as rows of one table: two contexts and the output of every
    class, then the output of every group. Outputs say how much likelier than
    by its frequency a class or group is, so zeros give plain frequencies.

    Group ``i`` has ``i + 1`` times ``WIDTH`` classes, in the order of their mass:
    frequent classes share theirs with few others. The width balances the number of
    groups with their size, as a token is compared with all of one and then with all
    of the other.
    """

    def __init__(self, mass: np.ndarray, table: np.ndarray | None = None):
        self.size, self.order = len(mass), np.argsort(-mass, kind="stable")
        rank = np.argsort(self.order)
        self.group = ((np.sqrt(8 * (rank // WIDTH) + 1) - 1) // 2).astype(np.int64)
        self.place = rank - WIDTH * (self.group * (self.group + 1) // 2)
        self.share = mass / mass.sum()
        self.group_share = np.bincount(self.group, self.share)
        self.mass = np.cumsum(self.share)
        if table is None:
            table = np.zeros((3 * self.size + len(self.group_share), DIMS), np.float32)
            table[: 2 * self.size] = np.random.default_rng(1).normal(0, 0.1, (2 * self.size, DIMS))
        self.table = table

    def hidden(self, context: np.ndarray) -> np.ndarray:
        return self.table.take(context[:, 0], 0) + self.table.take(self.size + context[:, 1], 0)

    def learn(self, context: np.ndarray, target: np.ndarray, rng: np.random.Generator, squares: np.ndarray, steps: np.ndarray) -> None:
        """One step of noise-contrastive estimation for classes and groups, with
        AdaGrad rates. The noise words are shared by the examples of the step;
        only rows that it meets change, and ``steps`` counts them."""
        size, odds = self.size, np.float32(np.log(NOISE))
        noise = np.searchsorted(self.mass, rng.random(NOISE)).clip(0, size - 1)
        # Frequent classes and groups are drawn many times: each is compared once.
        bad, drawn = np.unique(np.concatenate([2 * size + noise, 3 * size + self.group[noise]]), return_counts=True)
        fake, drawn = self.table.take(bad, 0), drawn.astype(np.float32)[:, None]
        hidden = self.hidden(context)
        # Logistic errors, -s(x) of the noise words and 1 - s(x) of the targets, where
        # 2 s(x) = 1 + tanh(x / 2). Large arrays are changed in place: new ones cost more.
        down = fake @ (hidden * np.float32(0.5)).T
        down -= odds / 2
        np.tanh(down, out=down)
        down += 1
        drawn *= -0.5
        back = down.T @ (fake * drawn)
        rows, grads = [context[:, 0], size + context[:, 1], bad], [down @ hidden * drawn]
        for good in (2 * size + target, 3 * size + self.group[target]):
            real = self.table.take(good, 0)
            up = (1 - np.tanh((np.einsum("ij,ij->i", hidden, real) - odds) / 2))[:, None] / 2
            real *= up
            back += real
            rows.append(good)
            grads.append(hidden * up)
        met, grad = row_sums(np.concatenate(rows), np.concatenate([back, back, *grads]))
        grad /= len(target)
        total = grad * grad
        total += squares.take(met, 0)
        squares[met] = total
        total += np.float32(1e-12)
        grad *= np.float32(RATE)
        grad /= np.sqrt(total, out=total)
        grad += self.table.take(met, 0)
        self.table[met] = grad
        steps[met] += 1

    def log_chances(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Log probability of each target class after its context."""
        out, size = np.zeros(len(target)), self.size
        groups, group_bias = self.table[3 * size :].T, np.log(self.group_share).astype(np.float32)
        classes, bias = self.table[2 * size : 3 * size][self.order], np.log(self.share[self.order]).astype(np.float32)
        for start in range(0, len(target), SCORED_AT_ONCE):
            part = slice(start, start + SCORED_AT_ONCE)
            hidden, group, place = self.hidden(context[part]), self.group[target[part]], self.place[target[part]]
            chance = out[part]
            for i in range(0, len(group), BATCH):
                chance[i : i + BATCH] = log_shares(hidden[i : i + BATCH] @ groups + group_bias, group[i : i + BATCH])
            order = np.argsort(group, kind="stable")
            ends = np.cumsum(np.bincount(group))
            for g in np.unique(group).tolist():
                at = order[ends[g - 1] if g else 0 : ends[g]]
                own = slice(WIDTH * (g * (g + 1) // 2), WIDTH * ((g + 1) * (g + 2) // 2))
                chance[at] += log_shares(hidden[at] @ classes[own].T + bias[own], place[at])
        return out


def sequences(texts: list[list[bytes]], classes: Classes) -> tuple[np.ndarray, np.ndarray]:
    """Context pairs (last word, the one before) and targets of all texts, given
    as words. Before a text stand two ends."""
    end, context, target = classes[END], [np.zeros((0, 2), np.int64)], [np.zeros(0, np.int64)]
    for words in texts:
        s = np.full(len(words) + 3, end, np.int64)
        s[2:-1] = np.fromiter(map(classes.__getitem__, words), np.int64, len(words))
        context.append(np.stack([s[1:-1], s[:-2]], 1))
        target.append(s[2:])
    return np.concatenate(context), np.concatenate(target)


def few_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Array]:
    """The first column in pieces of at most ``BATCH`` texts: split into words, a text
    takes many times its own memory."""
    for batch in batches:
        for i in range(0, batch.num_rows, BATCH):
            yield batch.column(0)[i : i + BATCH]


def merge_changes(parts: pa.Table) -> pa.Table:
    """Mean change of each row of one part of the table, by the steps of the tasks."""
    steps, total = np.zeros((PART_ROWS, 1)), np.zeros((PART_ROWS, DIMS))
    for rows, n, change in zip(*(parts[c].to_pylist() for c in ("rows", "steps", "change"))):
        at, n = np.frombuffer(rows, np.uint8), np.frombuffer(n, np.int32)[:, None]
        steps[at] += n
        total[at] += n * np.frombuffer(change, np.float16).reshape(-1, DIMS)
    change = (total / np.maximum(steps, 1)).astype(np.float32).tobytes()
    return pa.table({"part": parts["part"][:1], "change": pa.array([change], pa.binary())})


def training_tasks(tokens: int, classes: int) -> int:
    """Tasks of a slice. Each returns up to the whole model, so it learns from
    ``CLASS_TOKENS`` tokens or more for every class: what all tasks return then grows
    no faster than what they read, however large the vocabulary is."""
    return tokens // (SLICES * max(TASK_TOKENS, CLASS_TOKENS * classes)) + 1


def train(docs: DataFrame, vocab: Vocabulary) -> LogBilinear:
    """Fit on all texts, each seen once. Tasks start a slice from the averaged
    parameters of the one before and return the rows that they changed."""
    tasks = training_tasks(vocab.tokens, len(vocab.class_mass))
    context = docs.sparkSession.sparkContext
    model = LogBilinear(vocab.class_mass)
    for i in range(SLICES):
        shared = context.broadcast((vocab.classes, vocab.class_mass, model.table))

        def fit(batches):
            classes, mass, table = shared.value
            own, rng = LogBilinear(mass, table.copy()), np.random.default_rng(i)
            squares, steps = np.zeros_like(table), np.zeros(len(table), np.int32)
            for texts in few_texts(batches):
                pairs, target = sequences(list(map(spaced_words, utf8(texts))), classes)
                order = rng.permutation(len(target))
                for at in range(0, len(order), BATCH):
                    step = order[at : at + BATCH]
                    own.learn(pairs[step], target[step], rng, squares, steps)
            met = np.flatnonzero(steps)
            for rows in np.split(met, np.flatnonzero(np.diff(met // PART_ROWS)) + 1) if len(met) else []:
                change = (own.table[rows] - table[rows]).astype(np.float16)
                values = [(rows % PART_ROWS).astype(np.uint8), steps[rows], change]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([rows[0] // PART_ROWS], pa.int32()), *(pa.array([v.tobytes()], pa.binary()) for v in values)],
                    ["part", "rows", "steps", "change"],
                )

        part = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(SLICES)) == i).select("text")
        changes = (
            part.coalesce(tasks).mapInArrow(fit, "part int, rows binary, steps binary, change binary")
            .groupBy("part")
            .applyInArrow(merge_changes, "part int, change binary")
        )
        table = model.table.copy()
        for r in changes.collect():
            rows = table[r["part"] * PART_ROWS : (r["part"] + 1) * PART_ROWS]
            rows += np.frombuffer(r["change"], np.float32).reshape(-1, DIMS)[: len(rows)]
        model = LogBilinear(vocab.class_mass, table)
    return model


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``
    and ``score`` instead of ``text``, learned from the texts of ``training``.

    ``base_score`` adds up smoothed word frequencies, ``score`` the model's
    log10 probabilities; both include the end of the text. Null texts are
    empty. Counts of rare words are joined, not broadcast.
    """
    spark = docs.sparkSession
    counts = stored(count_words(training), "word-counts")
    vocab = vocabulary(counts)
    model = train(training, vocab)
    inside = np.log10(vocab.class_mass)
    own = np.array([vocab.counts.get(word, 0) for word in vocab.classes])
    shared = spark.sparkContext.broadcast((vocab.counts, vocab.classes, own, inside, model))

    @F.arrow_udf("struct<n_tokens bigint, n_known bigint, base double, model double, rare array<binary>>")
    def parts(texts: pa.Array) -> pa.Array:
        known, classes, own, inside, trained = shared.value
        rows = []
        for i in range(0, len(texts), BATCH):
            split = list(map(spaced_words, utf8(texts[i : i + BATCH])))
            context, target = sequences(split, classes)
            # A word's share of its class: its own mass over that of the class.
            chances = trained.log_chances(context, target) / np.log(10) - inside[target]
            ends = np.cumsum([len(words) + 1 for words in split])
            for words, end in zip(split, ends.tolist()):
                words.append(END)
                at = slice(end - len(words), end)
                # Only words without a class of their own are looked up again.
                n = own.take(target[at], mode="clip")
                for place in np.flatnonzero(target[at] >= len(own)).tolist():
                    n[place] = known.get(words[place], 0)
                frequent, model = np.log10(n[n > 0] + PRIOR).sum(), chances[at].sum()
                rare = [words[place] for place in np.flatnonzero(n == 0).tolist()]
                rows.append({"n_tokens": len(words), "n_known": len(words) - len(rare), "base": frequent, "model": model + frequent, "rare": rare})
        kind = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("model", pa.float64()), ("rare", pa.list_(pa.binary()))])
        return pa.array(rows, kind)

    rest = [c for c in docs.columns if c not in ("text", "n_tokens", "n_known", "train_tokens", "base_score", "score")]
    scored = stored(docs.select(*rest, F.monotonically_increasing_id().alias("_row"), parts("text").alias("_p")), "scored")
    log_mass = F.log10(F.coalesce("n", F.lit(0)) + PRIOR)
    rare = (
        scored.select("_row", F.explode("_p.rare").alias("word"))
        .join(counts, "word", "left")
        .groupBy("_row")
        .agg(F.sum(log_mass).alias("_mass"), F.count("n").alias("_found"))
    )
    mass = F.coalesce("_mass", F.lit(0.0))
    size = float(np.log10(vocab.tokens + PRIOR * (vocab.words + 1)))
    return scored.join(rare, "_row", "left").select(
        *rest,
        F.col("_p.n_tokens").alias("n_tokens"),
        (F.col("_p.n_known") + F.coalesce("_found", F.lit(0))).alias("n_known"),
        F.lit(vocab.tokens).cast("long").alias("train_tokens"),
        (F.col("_p.base") + mass - F.col("_p.n_tokens") * size).alias("base_score"),
        (F.col("_p.model") + mass).alias("score"),
    )


def language_model_scores(spark: SparkSession, tables_root: str) -> DataFrame:
    """Score every document by a model of nine tenths of the ids."""
    docs = read_table(spark, tables_root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(10)) == 0, F.lit(False))
    docs = docs.withColumn("held_out", held_out)
    return score_texts(docs, docs.where(~F.col("held_out")))
