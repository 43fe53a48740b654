"""Language identification on invented languages and on held-out documents."""

import random

import numpy as np
import pytest

from helpers import data_root, spark_rows, table_rows
from tidepool.llm import language

SOUNDS = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["ёж", "да", "ни", "ко"], "cc": ["scho", "ruk", "tz", "lo"]}


def invented(seed, n, languages=SOUNDS):
    rng = random.Random(seed)
    word = lambda name: "".join(rng.choices(languages[name], k=rng.randrange(1, 4)))
    return [(" ".join(word(name) for _ in range(rng.randrange(3, 30))), name) for name in rng.choices(sorted(languages), k=n)]


def test_invented_languages_are_told_apart(spark):
    rows = [*invented(1, 300), (None, "aa"), ("", "aa"), ("ka lo", None), *invented(2, 1) * 5]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, score string, terms int")
    model = language.fit(docs)
    assert model.languages == sorted(SOUNDS)
    assert 0.001 < (model.weights != 0).mean() < 0.2
    held_out = invented(3, 300)
    found = [model.predict(text) for text, _ in held_out]
    assert np.mean([name == want for (name, _), (_, want) in zip(found, held_out)]) > 0.97
    assert all(0 <= score <= 1 for _, score in found)


def test_texts_without_letters_and_untrained_models(spark):
    model = language.fit(spark.createDataFrame(invented(1, 40), "text string, lang string"))
    column = language.language_column(model, spark)
    texts = [None, "", " \t", "12 ½ _ !", "k", "ka " * 100_000, "\x00ka\x00"]
    out = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, i int").select("i", column("text").alias("l")).select("i", "l.*").orderBy("i").collect()
    assert [r["lang"] for r in out[:4]] == ["und"] * 4 and all(r["lang"] in model.languages for r in out[4:])
    empty = language.fit(spark.createDataFrame([], "text string, lang string"))
    assert empty.predict("ka lo") == ("und", 0.0)


def test_sample_is_bounded_and_has_every_language(spark):
    rows = [(f"ka lo {i}", "aa") for i in range(500)] + [("да ни", "bb"), ("scho ruk", "cc")]
    docs = spark.createDataFrame(rows * 3, "text string, lang string")
    assert language.fit(docs, per_language=50, sample_size=20).languages == sorted(SOUNDS)


def test_temperature_tempers_a_model_that_is_often_wrong():
    rng = random.Random(7)
    rows = [(rng.choice(["aa", "bb"]), *language.ngrams(text)) for text, _ in invented(5, 400)]
    model = language.train(rows)
    scores = [model.predict(text)[1] for text, _ in invented(6, 200)]
    assert np.mean(scores) < 0.65


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_held_out_documents(spark, tables):
    root = data_root() / tables
    if not root.is_dir():
        pytest.skip("no such tables")
    docs = table_rows(root, "documents")
    found = spark_rows(language.identify_languages(spark, str(root)))
    assert len(found) == len(docs)
    lang = {r["doc_id"]: r["lang"] for r in docs if r["lang"] and any(map(str.isalpha, r["text"] or ""))}
    right = [name == lang[i] for i, held_out, name, _ in found if held_out and i in lang]
    assert len(right) > 50 and np.mean(right) > 0.98
