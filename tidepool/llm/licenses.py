"""License scans: ordered signature rules over the words of a text.

A text is first searched for keywords; only the rules behind keywords that it
holds are tried. Where detections overlap, one that lies inside the words of a
detection of an earlier rule is suppressed. Four phrases that name a license
family are counted on their own, wherever their words stand in a row, and their
labels are never suppressed.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.llm.license_rules import RULES
from tidepool.llm.text import plain_text, utf8
from tidepool.sources.tables import read_table

FAMILIES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def compile_rules(text: str) -> list[tuple[bytes, list[tuple[int, str, re.Pattern]]]]:
    """Keywords, each with its rules: priority, label and pattern."""
    out: list = []
    for priority, line in enumerate(text.strip().split("\n")):
        if line.startswith("["):
            out.append((line[1:-1].encode(), []))
        else:
            label, _, pattern = line.partition(": ")
            out[-1][1].append((priority, label, re.compile(f"(?<![^ ])(?:{pattern})(?![^ ])")))
    return out


_rules = compile_rules(RULES)
_families = [(name.encode(), label, re.compile(f"(?<![^ ]){name}(?![^ ])")) for name, label in FAMILIES.items()]


def resolve(found: list[tuple[int, int, int, str]]) -> list[tuple[int, int, str]]:
    """Detections ``(priority, first, last, label)`` without those inside one
    of an earlier rule, by place. Both ends of the outermost ones rise together, so
    one search tells whether any of them holds a detection."""
    kept: list[tuple[int, int, str]] = []
    firsts: list[int] = []
    lasts: list[int] = []
    for _, first, last, label in sorted(found):
        before = bisect_right(firsts, first)
        if before and lasts[before - 1] >= last:
            continue
        kept.append((first, last, label))
        inside = slice(bisect_left(firsts, first), bisect_right(lasts, last))
        firsts[inside], lasts[inside] = [first], [last]
    return sorted(kept)


def scan(text: bytes) -> dict:
    """The text's words, family phrases (first words and labels) and detections
    (first and last word, label)."""
    words = plain_text(text).split()
    plain = b" ".join(words)
    rules = [rule for keyword, group in _rules if keyword in plain for rule in group]
    families = [f for f in _families if f[0] in plain]
    out: dict = {"n_words": len(words), "phrases": [], "detections": []}
    if rules or families:
        joined = plain.decode()
        spaces = [m.start() for m in re.finditer(" ", joined)]
        found = [
            (priority, bisect_right(spaces, m.start()), bisect_right(spaces, m.end() - 1), label)
            for priority, label, pattern in rules
            for m in pattern.finditer(joined)
        ]
        phrases = [(bisect_right(spaces, m.start()), label) for _, label, pattern in families for m in pattern.finditer(joined)]
        out["phrases"] = [{"first": first, "label": label} for first, label in sorted(phrases)]
        out["detections"] = [{"first": a, "last": b, "label": label} for a, b, label in resolve(found)]
    return out


PHRASE = pa.struct([("first", pa.int64()), ("label", pa.string())])
DETECTION = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("label", pa.string())])
SCAN = pa.struct([("n_words", pa.int64()), ("phrases", pa.list_(PHRASE)), ("detections", pa.list_(DETECTION))])


@F.arrow_udf(
    T.StructType()
    .add("n_words", T.LongType())
    .add("phrases", T.ArrayType(T.StructType().add("first", T.LongType()).add("label", T.StringType())))
    .add("detections", T.ArrayType(T.StructType().add("first", T.LongType()).add("last", T.LongType()).add("label", T.StringType())))
)
def scan_licenses(texts: pa.Array) -> pa.Array:
    """A column function: text to its words, phrases and detections. A null
    text is empty."""
    return pa.array([scan(t) for t in utf8(texts)], SCAN)


def license_scan(spark: SparkSession, tables_root: str) -> DataFrame:
    """Licenses that each document names. ``score`` says how sure it is that
    the text states a license: it grows with the words that signatures cover."""
    found = read_table(spark, tables_root, "documents").select("doc_id", scan_licenses("text").alias("s"))
    names = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*columns))), ",")
    places, own = F.col("s.phrases.first"), F.col("s.phrases.label")
    covered = F.expr("aggregate(s.detections, 0L, (n, d) -> n + d.last - d.first + 1) + 2 * size(s.phrases)")
    return found.select(
        "doc_id",
        "s.n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        names(own).alias("base_labels"),
        names(own, F.col("s.detections.label")).alias("labels"),
        (1 - F.pow(F.lit(0.8), covered)).alias("score"),
    )
