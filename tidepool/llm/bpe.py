"""Byte-pair encoding and decoding with a word-level vocabulary file.

The vocabulary file is a ``tokenizers`` JSON model with word-end symbols. Words
of many texts are encoded together: their symbols lie in one flat array, and
each round finds every word's lowest-ranked pair by binary search over the
sorted pair keys and merges it. A word leaves the array when no pair is left.
"""

from __future__ import annotations

import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
CHUNK_BYTES = 2 << 20
KNOWN_WORDS = 200_000
_NO_RANK = np.int64(1 << 40)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    printable Latin-1 bytes stand for themselves, others count up from 256."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(rest)) for b in range(256)]


class WordBpe:
    """A vocabulary with its merges; encodes and decodes lists of texts."""

    def __init__(self, spec: dict):
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        symbols = byte_symbols()
        self.first = np.array([[vocab[s], vocab[s + end]] for s in symbols], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right = (np.array([vocab[m[i]] for m in merges], np.int64) for i in (0, 1))
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = np.empty(max([*vocab.values(), *self.special.values()]) + 1, object)
        for name, i in [*vocab.items(), *self.special.items()]:
            self.names[i] = name
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.find_words = regex.compile(split).findall
        self.find_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.known: dict[str, int] = {}
        self._forget()

    def _forget(self) -> None:
        self.known.clear()
        self.flat, self.lengths = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i, (name, token) in enumerate(self.special.items()):
            self.known[name] = i
            self.flat.append(np.array([token]))
            self.lengths.append(np.array([1]))

    def words(self, text: str) -> list[str]:
        """The text's words and special tokens, normalised."""
        parts = self.find_special.split(text) if "<|" in text else [text]
        out: list[str] = []
        for i, part in enumerate(parts):
            # A capital sigma is lowered on its own, not by its place in the word.
            out += [part] if i % 2 else self.find_words(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return out

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the words, one after another, and how many each has."""
        raw = [w.encode() for w in words]
        size = np.array([len(w) for w in raw], np.int64)
        word = np.repeat(np.arange(len(raw)), size)
        last = np.zeros(len(word), np.int64)
        last[np.cumsum(size) - 1] = 1
        symbol = self.first[np.frombuffer(b"".join(raw), np.uint8), last]
        done_words, done_symbols = [], []
        while len(symbol):
            key = symbol[:-1] << 32 | symbol[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.full(len(symbol), _NO_RANK)
            rank[:-1] = np.where((self.keys[at] == key) & (word[:-1] == word[1:]), self.ranks[at], _NO_RANK)
            start = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            lowest = np.repeat(np.minimum.reduceat(rank, start), np.diff(np.append(start, len(word))))
            over = lowest == _NO_RANK
            done_words.append(word[over])
            done_symbols.append(symbol[over])
            hit = np.flatnonzero((rank == lowest) & ~over)
            # Of overlapping pairs (a symbol repeated) every second one merges.
            run = np.concatenate([[True], np.diff(hit) != 1])[: len(hit)]
            hit = hit[(np.arange(len(hit)) - np.maximum.accumulate(np.where(run, np.arange(len(hit)), 0))) % 2 == 0]
            symbol[hit] = self.merged[rank[hit]]
            stays = ~over
            stays[hit + 1] = False
            symbol, word = symbol[stays], word[stays]
        word = np.concatenate([*done_words, np.zeros(0, np.int64)])
        order = np.argsort(word, kind="stable")
        return np.concatenate([*done_symbols, np.zeros(0, np.int64)])[order], np.bincount(word, minlength=len(words))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text. Words met before are not merged again."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        known, new, rows = self.known, [], []
        for text in texts:
            words = self.words(text)
            for w in set(words).difference(known):
                known[w] = len(known)
                new.append(w)
            rows.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
        if new:
            flat, lengths = self.merge(new)
            self.flat, self.lengths = [np.concatenate([*self.flat, flat])], [np.concatenate([*self.lengths, lengths])]
        elif len(self.flat) > 1:
            self.flat, self.lengths = [np.concatenate(self.flat)], [np.concatenate(self.lengths)]
        flat, lengths = self.flat[0], self.lengths[0]
        begins = np.cumsum(lengths) - lengths
        out = []
        for w in rows:
            n = lengths[w]
            shift = np.repeat(begins[w] - (np.cumsum(n) - n), n)
            out.append(flat[shift + np.arange(len(shift))].astype("<u4"))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """Token strings joined by spaces, as the vocabulary has no decoder."""
        return " ".join(self.names[ids].tolist())


_loaded: dict[str, WordBpe] = {}


def _load(name: str) -> WordBpe:
    """The vocabulary that Spark shipped to this worker, parsed once."""
    if name not in _loaded:
        with open(SparkFiles.get(name), encoding="utf-8") as f:
            _loaded[name] = WordBpe(json.load(f))
    return _loaded[name]


def tokenizer_columns(spark: SparkSession, vocabulary: str):
    """Two column functions: ``encode`` turns a text into its token ids (packed
    little-endian 32-bit integers; a null text is empty), ``decode`` turns ids
    into text. ``vocabulary`` is a file path on the driver; Spark ships it."""
    spark.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        bpe, out, part, size = _load(name), [], [], 0
        for text in texts:
            part.append(text.as_py() or "")
            size += len(part[-1])
            if size > CHUNK_BYTES:
                out += [ids.tobytes() for ids in bpe.encode(part)]
                part, size = [], 0
        return pa.array(out + [ids.tobytes() for ids in bpe.encode(part)], pa.binary())

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        bpe = _load(name)
        return pa.array([bpe.decode(np.frombuffer(i.as_py() or b"", "<u4")) for i in ids], pa.string())

    return encode, decode


def tokenize(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``token_ids`` (packed) and ``n_tokens`` instead of ``text``."""
    encode, _ = tokenizer_columns(docs.sparkSession, vocabulary)
    return docs.withColumn("token_ids", encode("text")).withColumn("n_tokens", F.octet_length("token_ids") / 4).withColumn("n_tokens", F.col("n_tokens").cast("long")).drop("text")


def token_round_trip(spark: SparkSession, tables_root: str, vocabulary: str | None = None) -> DataFrame:
    """Per document: number of tokens, and digests of the ids and of the text
    they decode to. The vocabulary defaults to the one in ``TOKENIZER_DIR``."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    encode, decode = tokenizer_columns(spark, path)
    docs = read_table(spark, tables_root, "documents").select("doc_id", encode("text").alias("ids"))
    return docs.withColumn("decoded", decode("ids")).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
