"""Source divergence against a brute-force version. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from helpers import data_root, table_rows
from tidepool.llm import divergence


def brute(rows, least=3, top=200):
    """Rows of the report from (text, lang, source)."""
    docs, uses, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((a or "", b or "", c or "") for a, b, c in rows):
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        groups[lang].add(source)
        docs[lang].update(set(found))
        uses[lang, source].update(found)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= least]
        share = {}
        for s in [*sources, None]:
            count = uses[lang, s] if s is not None else sum((uses[lang, x] for x in sources), Counter())
            size = sum(count[t] for t in kept) + len(kept)
            share[s] = {t: 1 + 10**9 * (count[t] + 1) // size for t in kept}
        f = lambda p, q: (p - q) * (p - q) // q
        for s in sources:
            pairs = [(o, sum(f(share[s][t], share[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, f(share[s][t], share[None][t])) for t in kept if uses[lang, s][t] and share[s][t] > share[None][t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                out += [(lang, s, part, item, value, i) for i, (item, value) in enumerate(ranked, 1)]
    return sorted(out)


def test_transducer_numbers_sorted_terms():
    rng = random.Random(3)
    terms = sorted({bytes(rng.choice(b"ab\xc3z") for _ in range(rng.randrange(1, 9))) for _ in range(3000)})
    t = divergence.Transducer(terms)
    assert [t.ordinal(x) for x in terms] == list(range(len(terms))) and t.size == len(terms)
    known = set(terms)
    assert all(t.ordinal(x + b"q") is None and (t.ordinal(x[:-1]) is None) == (x[:-1] not in known) for x in terms)


def test_transducer_is_minimal():
    """It has one state for each set of endings that a beginning can have."""
    terms = sorted(stem + end for stem in (b"walk", b"talk", b"jump", b"bark") for end in (b"", b"ing", b"s"))
    beginnings = {t[:i] for t in terms for i in range(len(t) + 1)}
    endings = {tuple(t[len(b) :] for t in terms if t.startswith(b)) for b in beginnings}
    assert divergence.Transducer(terms).n_states == len(endings)
    assert divergence.Transducer([]).ordinal(b"a") is None


@pytest.mark.parametrize("range_terms, task_bytes", [(4, 1 << 20), (4, 200), (1 << 16, 1 << 20)])
def test_report_matches_brute_force(spark, monkeypatch, range_terms, task_bytes):
    monkeypatch.setattr(divergence, "RANGE_TERMS", range_terms)
    monkeypatch.setattr(divergence, "TASK_BYTES", task_bytes)
    monkeypatch.setattr(divergence, "COUNTED_AT_ONCE", 20)
    rng = random.Random(4)
    words = ["Ab", "ab", "été", "ÉTÉ", "x", "it's", "日本", "zz9zz", "long" * 300, *"cdefghij"]
    rows = [(" ".join(rng.choices(words, k=rng.randrange(30))), rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "é", None])) for _ in range(80)]
    rows += [("only here", "it", "s1"), (None, "it", "s2"), ("", "fr", "s9"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, value string, rank int")
    assert sorted(map(tuple, divergence.source_divergence(docs, top=5).collect())) == brute(rows, top=5)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_audit_of_the_documents(spark, tables):
    root = data_root() / tables
    if not root.is_dir():
        pytest.skip("no such tables")
    want = brute([(r["text"], r["lang"], r["source"]) for r in table_rows(root, "documents")])
    assert sorted(map(tuple, divergence.source_divergence_audit(spark, str(root)).collect())) == want


def test_shares_of_large_counts():
    import numpy as np

    counts, size = np.array([0, 5, 10**12, 4 * 10**15]), np.array([7, 7, 10**13, 8 * 10**15])
    assert divergence.shares(counts, size).tolist() == [1 + 10**9 * (c + 1) // n for c, n in zip(counts.tolist(), size.tolist())]
