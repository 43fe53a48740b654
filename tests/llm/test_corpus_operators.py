"""Corpus operators against brute force on small rows, odd ones included.

All texts are made up for the tests.
"""

import hashlib
import itertools
import json
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidepool.llm import bpe, contamination, language_model, licenses, lines, passages, quality, simhash, topk, warc
from tidepool.llm.components import components, spanning_edges

SCHEMA = "doc_id long, text string, score string, rank int"


def words_of(seed, n, size=60):
    rng = random.Random(seed)
    return [f"{rng.choice('abcdefgh')}{rng.randrange(size)}é" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, nulls, repeated rows and ids."""
    shared, long = " ".join(words_of(1, 70, 9999)), " ".join(words_of(2, 30000, 9999))
    texts = [" ".join(words_of(i + 10, 5 * i + 1)) for i in range(20)]
    texts += [shared, f"before {shared} after", f"{shared}\n{shared}", "", " \t\n", "A line that repeats\nshort\nshort", " a LINE that repeats \nother"]
    texts += [long, long + " end", long, "one two three four five six seven eight nine", "Σ <|endoftext|> aaaa !!!! 'll"]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(40, None, None, None), (None, shared, "y", 2), (3, texts[3], "x", 1), (None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def rows_of(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.select("doc_id", "text").collect()]


def smaller(a, b):
    return a is not None and b is not None and a < b


def test_lines_stay_in_their_first_document(docs):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))
    first = {}
    for doc_id, text in rows_of(docs):
        for line in text.split("\n"):
            rank = -1 if doc_id is None else doc_id
            first[key(line)] = min(first.get(key(line), rank), rank)
    want = []
    for doc_id, text in rows_of(docs):
        kept = [x for x in text.split("\n") if len(key(x)) < 10 or first[key(x)] == (-1 if doc_id is None else doc_id)]
        want.append((doc_id, "\n".join(kept), text.count("\n") + 1))
    out = lines.drop_repeated_lines(docs)
    assert out.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert sorted(map(repr, want)) == sorted(repr((r["doc_id"], r["text"], r["n_lines"])) for r in out.collect())


def test_simhash_components_match_all_pairs(docs, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_POINTS", 4)
    prints = [(i, simhash.fingerprint(t.encode(), 3)) for i, t in rows_of(docs)]
    near = lambda a, b: bin((a ^ b) & (2**64 - 1)).count("1") <= 2
    root = {i: i for i, _ in prints if i is not None}
    for _ in root:
        for i, a in prints:
            for j, b in prints:
                if i is not None and j is not None and near(a, b):
                    root[i] = root[j] = min(root[i], root[j])
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(prints)
    assert all(r["component_id"] == root[r["doc_id"]] for r in found if r["doc_id"] is not None)
    kept = [r["doc_id"] for r in simhash.one_per_group(docs).collect()]
    assert sorted(i for i in kept if i is not None) == sorted({*root.values()}) and kept.count(None) == 2


def test_texts_that_share_an_id_are_told_apart(spark):
    copied, other = " ".join(words_of(1, 80)), " ".join(words_of(2, 80))
    rows = spark.createDataFrame([(1, copied), (5, copied), (5, other), (5, other)], "doc_id long, text string")
    assert sorted(tuple(r) for r in simhash.one_per_group(rows).collect()) == [(1, copied), (5, other)]


def test_fingerprint_counts_bits_of_shingles():
    words = b"a b C d".lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), seed=42) for i in range(2)]
    assert simhash.fingerprint(b"a b C\td", 3) & (2**64 - 1) == hashes[0] & hashes[1]
    assert simhash.fingerprint(b" \n", 3) == 0


def test_close_pairs_keep_a_dense_group_connected():
    rng = np.random.default_rng(0)
    chain = np.cumsum(np.ones(900, np.uint64)) ^ np.uint64(1 << 60)
    points = np.unique(np.concatenate([chain, rng.integers(0, 2**63, 900).astype(np.uint64)]))
    a, b = simhash.close_pairs(points, np.ones(len(points), bool), 2)
    assert len(a) < len(points) and len(set(a)) == 899 and len(set(b)) == 1


def test_components_of_a_long_chain(spark):
    ids = random.Random(3).sample(range(1000), 200)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    assert {(r["node"], r["root"]) for r in components(edges).collect()} == {(i, min(ids)) for i in ids} - {(min(ids), min(ids))}
    node, root = spanning_edges(np.array(ids[:-1]), np.array(ids[1:]))
    assert len(node) == 199 and set(root) == {min(ids)}


def test_passages_match_window_by_window(docs):
    want = []
    rows = rows_of(docs)
    for doc_id, text in rows:
        words, gone = text.split(), set()
        if len(words) < 20000:
            spans = {tuple(words[i : i + 50]) for i in range(len(words) - 49)}
            earlier = {w for other, t in rows if smaller(other, doc_id) for p in [t.split()] for i in range(len(p) - 49) if (w := tuple(p[i : i + 50])) in spans}
            for i in range(len(words) - 49):
                if tuple(words[i : i + 50]) in earlier:
                    gone.update(range(i, i + 50))
        elif doc_id in (28, 29):
            gone = set(range(30000))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        want.append((doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    out = passages.repeated_passages(docs)
    assert out.columns == [*docs.columns, "n_words", "removed"]
    assert sorted(map(repr, docs.collect())) == sorted(map(repr, out.select(*docs.columns).collect()))
    found = [
        (r["doc_id"], r["n_words"], sum(b - a + 1 for a, b in r["removed"]), hashlib.sha256(r["kept"].encode()).hexdigest())
        for r in out.withColumn("kept", passages.kept_words("text", "removed")).collect()
    ]
    assert sorted(map(repr, want)) == sorted(map(repr, found))


def test_bpe_equals_the_reference_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    mine, theirs = bpe.WordBpe(json.load(open(path))), Tokenizer.from_file(path)
    texts = ["", "aaaaaaa aaaa", "It's THEY'LL", "ΑΣ İ é", "<|endoftext|>x<|startoftext|> y<|end", "12½ 日本 😀😀", "ab" * 5000, "!" * 999, "x\x1cy\x85z"]
    texts += [" ".join(words_of(i, 50)) for i in range(20)]
    for ids, want in zip(mine.encode(texts), theirs.encode_batch(texts, add_special_tokens=False)):
        assert ids.tolist() == want.ids
        assert mine.decode(ids) == theirs.decode(want.ids, skip_special_tokens=False)


def test_tokenize_handles_all_rows(docs):
    out = bpe.tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)).collect()
    assert len(out) == docs.count() and all(len(r["token_ids"]) == 4 * r["n_tokens"] for r in out)


@pytest.mark.parametrize("group_bytes", [1 << 25, 200])
def test_decontamination_finds_every_window(spark, docs, monkeypatch, group_bytes):
    monkeypatch.setattr(contamination, "GROUP_BYTES", group_bytes)
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    items = [(1, " ".join(words_of(15, 26))), (2, "Two, three!"), (2, "Two, three!"), (3, None), (4, "..."), (None, "seven eight"), (5, " ".join(words_of(2, 40, 9999)))]
    want = []
    for doc_id, text in rows_of(docs):
        words, hit, found = split(text), set(), set()
        for item, phrase in items:
            p = split(phrase)
            for w in {tuple(p[i : i + 10]) for i in range(max(1, len(p) - 9))} if p else ():
                for i in range(len(words) - len(w) + 1):
                    if words[i] == w[0] and tuple(words[i : i + len(w)]) == w:
                        hit.update(range(i, i + len(w)))
                        found.add(item)
        want.append((doc_id, len(words), len(hit), sorted(found - {None})))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = [(r["doc_id"], r["found"]["n_words"], sum(b - a + 1 for a, b in r["found"]["spans"]), sorted(r["found"]["items"])) for r in contamination.contamination(docs, benchmark).collect()]
    assert sorted(map(repr, want)) == sorted(map(repr, got))
    clean = contamination.decontaminate(docs, benchmark)
    assert clean.columns == docs.columns
    assert "one \n four five six \n nine" in [r["text"] for r in clean.collect()]


def test_repeated_benchmark_rows_are_searched_once(spark, docs, monkeypatch):
    sizes, windows = [], contamination.windows
    monkeypatch.setattr(contamination, "windows", lambda items, words: sizes.append(len(items)) or windows(items, words))
    contamination.contamination(docs, spark.createDataFrame([(1, "one two three")] * 50, "item_id long, text string"))
    assert sizes == [1]


def test_license_phrases_and_suppression():
    found = licenses.scan("Under the GNU General\nPublic License, version 3. CC-BY-NC 4.0; cc  by".encode())
    assert [(p["first"], p["label"]) for p in found["phrases"]] == [(2, "gpl"), (8, "cc-by"), (13, "cc-by")]
    assert [d["label"] for d in found["detections"]] == ["gpl-3.0", "cc-by-nc-4.0"]
    assert licenses.scan(b"")["n_words"] == 0 and not licenses.scan(b"submit licensee")["detections"]
    assert licenses.resolve([(2, 0, 3, "b"), (1, 0, 5, "a"), (3, 4, 8, "c")]) == [(0, 5, "a"), (4, 8, "c")]


def examples(tree):
    """Texts that a parsed pattern matches: each choice, optional parts with and
    without."""
    parts = []
    for op, value in tree:
        match str(op):
            case "LITERAL":
                parts.append([chr(value)])
            case "NOT_LITERAL":
                parts.append(["x"])
            case "IN":
                parts.append([chr(v[0] if str(kind) == "RANGE" else v) for kind, v in value])
            case "SUBPATTERN":
                parts.append(examples(value[3]))
            case "BRANCH":
                parts.append([text for branch in value[1] for text in examples(branch)])
            case "MAX_REPEAT":
                least, _, inner = value
                found = examples(inner) if str(inner[0][0]) != "ANY" else [""]
                parts.append([found[0] * least] if least else ["", *found])
    return ["".join(choice) for choice in itertools.product(*parts)]


def test_suppression_against_all_pairs():
    draw = random.Random(3)
    for _ in range(500):
        found = [(draw.randrange(5), a := draw.randrange(25), a + draw.randrange(10), "x") for _ in range(draw.randrange(20))]
        kept = []
        for _, first, last, label in sorted(found):
            if not any(a <= first and last <= b for a, b, _ in kept):
                kept.append((first, last, label))
        assert licenses.resolve(found) == sorted(kept)


def test_very_many_licenses_in_one_text():
    n = 100_000
    found = licenses.scan(b"cc by 4 0 " * n)
    assert len(found["phrases"]) == n and len(found["detections"]) == n


def test_every_license_rule_is_tried_on_what_it_matches():
    for keyword, rules in licenses._rules:
        for _, label, pattern in rules:
            texts = examples(re._parser.parse(pattern.pattern))
            assert all(pattern.search(text) and keyword.decode() in text for text in texts), (keyword, label)
            assert any(label in [d["label"] for d in licenses.scan(text.encode())["detections"]] for text in texts), (keyword, label)


def test_x11_license_text():
    text = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
    use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall
    be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY
    KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL THE X CONSORTIUM BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY."""
    assert "x11" in [d["label"] for d in licenses.scan(text.encode())["detections"]]


def test_top_k_is_exact_with_ties_and_odd_rows(spark):
    rng = random.Random(5)
    rows = [(i, [rng.randrange(-9, 9) for _ in range(40 - i % 3)]) for i in range(300)]
    rows += [(400, rows[7][1]), (None, [1]), (401, None), (402, []), (7, rows[7][1])]
    vectors = {i: v for i, v in rows if i is not None and v is not None}
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    want = set()
    for q in (i for i in vectors if i % 50 == 0):
        ranked = sorted((-dot(vectors[q], v), i) for i, v in vectors.items() if i != q)[:5]
        want |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(ranked)}
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    assert {tuple(r) for r in topk.top_k(frame, F.col("vec_id") % 50 == 0).collect()} == want


def test_warc_round_trip(spark, tmp_path):
    html = "<p>é</p>" * 20
    rows = [(3, "http://a/ b\n", html), (1, None, html), (2, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", html), (3, "http://a/ b\n", html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.write_archives(pages, str(tmp_path))
    records = warc.read_records(index, str(tmp_path)).collect()
    assert sorted((r["page_id"] or 0, r["record_type"], r["refers_to"]) for r in records) == sorted(
        [(0, "response", None), (1, "response", None), (2, "response", None), (3, "revisit", 1), (3, "revisit", 1), (4, "response", None), (5, "response", None)], key=lambda r: r[:2]
    )
    for r in records:
        if r["payload"] is not None:
            assert len(r["payload"]) == r["payload_bytes"] and hashlib.sha256(r["payload"]).hexdigest() == r["payload_digest"]
    assert {r["payload_bytes"] for r in records if r["record_type"] == "revisit"} == {len(html.encode())}
    some = warc.read_records(index.where("page_id = 2"), str(tmp_path)).collect()
    assert [bytes(r["payload"]) for r in some] == [b"short"]


def test_quality_votes_on_held_out_texts(spark, docs):
    good = [(i, " ".join(words_of(i, 40))) for i in range(60)]
    bad = [(i, " | ".join(w.upper() for w in words_of(i, 40))) for i in range(60, 120)]
    texts = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120) if i % 4] + [(None, 1), (500, 0), (1, None)], "doc_id long, quality int")
    score = quality.quality_score(quality.fit(texts, labels), spark)
    found = {r["doc_id"]: r["s"] for r in texts.select("doc_id", score("text").alias("s")).collect()}
    assert all((found[i] > 0.5) == (i < 60) for i in range(0, 120, 4))
    assert all(0 <= r["s"] <= 1 for r in docs.select(score("text").alias("s")).collect())
    nothing = quality.quality_score(quality.fit(texts, labels.limit(0)), spark)
    assert {r["s"] for r in texts.select(nothing("text").alias("s")).collect()} == {0.5}


def test_quality_sample_keeps_the_ratio_of_the_labels(spark):
    texts = spark.range(1000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    labels = texts.select("doc_id", (F.col("doc_id") % 10 != 0).cast("int").alias("quality"))
    voters = quality.fit(texts, labels, 200).labels
    assert len(voters) == 200 and 0.8 < voters.mean() < 0.97


def test_language_model_is_normalised_and_beats_frequencies(spark, docs):
    # Every word is followed by the next of a fixed cycle of made-up words.
    cycle = [f"w{i}" for i in range(30)]
    texts = [(i, " ".join(cycle[(i + j) % 30] for j in range(200))) for i in range(150)]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    scored = language_model.score_texts(frame, frame).collect()
    assert sum(r["score"] for r in scored) > 0.8 * sum(r["base_score"] for r in scored)
    model = language_model.LogBilinear(np.arange(1.0, 1065))
    model.table[:] = np.random.default_rng(2).normal(0, 1, model.table.shape)
    assert np.allclose(np.exp(model.log_chances(np.tile([3, 8], (1064, 1)), np.arange(1064))).sum(), 1)
    odd = language_model.score_texts(docs, docs.limit(0)).collect()
    assert len(odd) == docs.count() and all(r["n_known"] == 0 and r["base_score"] == 0 for r in odd)


def test_language_model_splits_few_texts_at_once():
    batches = [pa.record_batch({"text": [str(i) for i in range(n)]}) for n in (0, 3000, 5)]
    pieces = list(language_model.few_texts(batches))
    assert max(map(len, pieces)) <= language_model.BATCH
    assert [t for p in pieces for t in p.to_pylist()] == [t for b in batches for t in b["text"].to_pylist()]


def test_language_model_returns_no_more_than_it_reads():
    # Each task returns up to three rows of the model for every class, of 2 bytes a number.
    for tokens, classes in ((10**8, 10**5), (10**9, 10**6), (10**10, 10**7)):
        tasks = language_model.SLICES * (language_model.training_tasks(tokens, classes) - 1)
        assert tasks * 3 * classes * 2 * language_model.DIMS < 2 * tokens


def test_language_model_tells_all_recurring_words_apart(spark):
    # Made-up words with one ending; each of them is followed by a word of its own.
    texts = [(i, " ".join(f"a{(i * 5 + j) % 1500}xx b{(i * 5 + j) % 1500}xx" for j in range(500))) for i in range(300)]
    counts = language_model.count_words(spark.createDataFrame(texts, "doc_id long, text string"))
    classes = language_model.vocabulary(counts).classes
    assert len({classes[f"{side}{i}xx".encode()] for side in "ab" for i in range(1500)}) == 3000


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for out in (lines.drop_repeated_lines(none), simhash.near_duplicates(none), passages.repeated_passages(none), contamination.contamination(none, benchmark)):
        assert out.count() == 0
    assert contamination.decontaminate(docs, benchmark).count() == docs.count()
