"""Periodic runs against a search of every stretch. All texts are made up."""

import hashlib
import random

import pytest

from tidepool.llm import periodic


def brute_runs(words, least=12):
    """Every stretch that equals itself moved by some period and cannot grow; of
    the periods of one stretch the smallest."""
    runs, n = {}, len(words)
    for q in range(1, n // 2 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            if length >= max(least, 2 * q):
                runs.setdefault((start, length), q)
            start = end + 1
    return sorted((a, n, q) for (a, n), q in runs.items())


def texts():
    rng = random.Random(5)
    for letters in (1, 2, 3, 5):
        for _ in range(150):
            yield [rng.choice("abcdefgh"[:letters]).encode() for _ in range(rng.randrange(70))]
    for _ in range(150):
        unit = [b"%d" % rng.randrange(30) for _ in range(rng.randrange(1, 12))]
        rest = [b"%d" % rng.randrange(30) for _ in range(rng.randrange(40))]
        yield rest[:9] + (unit * 9)[: rng.randrange(90)] + rest + unit * 2 + rest


def test_runs_match_a_search_of_all_stretches():
    found = 0
    for words in texts():
        want = brute_runs(words)
        assert periodic.find_runs(words) == want, words
        found += len(want)
    assert found > 400


def test_long_text_of_one_word():
    words = [b"a"] * 50_000
    assert periodic.find_runs(words) == [(0, 50_000, 1)]
    assert periodic.without_repeats(words, [(0, 50_000, 1)]) == [b"a"]


def test_frequent_phrase_with_many_left_words():
    words = [w for i in range(20_000) for w in (b"%d" % i, *b"one two three four five six seven".split())]
    assert periodic.find_runs(words) == []


def test_collapsed_texts_and_summary(spark):
    loop = "say it again and again now " * 4
    rows = [(1, "first " + loop + "last", "x", 7), (2, None, "x", 7), (None, "", None, None), (4, " \t\n", "y", 0), (1, "first " + loop + "last", "x", 7), (5, "no run here", "z", 1), (6, "é " * 13, "z", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, length int")
    out = periodic.collapse_runs(docs)
    assert out.columns == ["doc_id", "length", "text", "runs"]
    got = sorted(((r["doc_id"], r["text"], [tuple(x) for x in r["runs"]]) for r in out.collect()), key=repr)
    first = (1, "first say it again and again now last", [(1, 24, 6)])
    assert got == sorted([first, first, (2, "", []), (None, "", []), (4, "", []), (5, "no run here", []), (6, "é", [(0, 13, 1)])], key=repr)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    summary = {r["doc_id"]: tuple(r)[1:] for r in periodic.run_summary(docs).collect()}
    assert summary[1] == (1, 1, 24, 6, 4000, sha("1,24,6\n"), sha(first[1]))
    assert summary[2] == (0, None, None, None, None, sha(""), sha(""))
    assert periodic.run_summary(docs.limit(0)).count() == 0


@pytest.mark.parametrize("least", [5, 12])
def test_shorter_runs_on_request(least):
    words = b"x a b a b a b a b y c c c c c c z".split()
    assert periodic.find_runs(words, least) == brute_runs(words, least)
