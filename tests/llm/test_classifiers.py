"""Toxicity and language models: held-out accuracy, exact best paths and odd rows."""

import itertools
import random

import numpy as np
import pytest

from tessera.llm import languages, toxicity


def made_up_labels(n, seed):
    """Word salad with made-up insults in the toxic texts."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(n):
        toxic = int(rng.random() < 0.2)
        text = rng.choices(words, k=rng.randint(5, 80))
        if toxic:
            text += [rng.choice(["grumbo", "flarnish"]) + rng.choice(["", "er", "ing", "s"])] * 2
        rng.shuffle(text)
        rows.append((i, " ".join(text), toxic))
    return rows


def test_toxicity_is_learned_from_positives_and_unlabelled_text(spark):
    train, test = made_up_labels(900, 1), made_up_labels(300, 2)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in train] + [(None, "a", "x"), (-1, None, "x")], "doc_id long, text string, toxic string")
    # Only a third of the clean documents has a label, and a few labels are null.
    labels = [(i, t if i % 50 else None) for i, _, t in train if t or i % 3 == 0]
    detector = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"), prior=0.2)
    right = sum((detector.score(text) >= 0.5) == bool(toxic) for _, text, toxic in test)
    assert right >= 290
    scored = docs.limit(3).select(toxicity.score(detector, "text").alias("s")).collect()
    assert all(0 <= r["s"] <= 1 for r in scored)
    assert detector.score(None) == detector.score("") < 0.5


def test_nothing_is_toxic_without_positives(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    detector = toxicity.train(docs, spark.createDataFrame([(1, 0)], "doc_id long, toxic int"))
    assert detector.score("a b") < 0.01


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    made_up = {
        "aa": ["taka", "moro", "lipa", "kato", "rima"],
        "bb": ["schwen", "grüth", "plent", "drisch", "blön"],
        "cc": ["дома", "река", "поле", "море"],
    }
    rows = [(" ".join(rng.choices(words, k=30)), lang) for lang, words in made_up.items() for _ in range(40)]
    return languages.train(spark.createDataFrame([*rows, (None, "aa"), ("taka", None)], "text string, lang string"))


def test_spans_of_mixed_text(model):
    found = model.label("Taka moro, lipa kato rima moro! Plent drisch 12 blön schwen grüth. Дома река поле")
    assert [(s["words"], s["lang"]) for s in found["spans"]] == [(6, "aa"), (5, "bb"), (3, "cc")]
    assert found["lang"] in ("aa", "bb") and 0.3 < found["share"] < 0.5


def test_texts_without_letters_are_unknown(spark, model):
    texts = [None, "", "12 !?", "moro", "w" * 50_000, "moro " * 20_000]
    frame = spark.createDataFrame([(t, "xx") for t in texts], "text string, lang string")
    found = [r["f"] for r in frame.select(languages.label(model, "text").alias("f")).collect()]
    assert [f["lang"] for f in found[:4]] == ["und", "und", "und", "aa"]
    assert [len(f["spans"]) for f in found] == [0, 0, 0, 1, 1, 1]
    empty = languages.train(frame.limit(0))
    assert empty.label("moro")["lang"] == "und"


def test_single_letters_and_numerals(model):
    assert [model.label(t)["share"] for t in ("a", "I", "moro a", "½ moro ²")] == [1.0] * 4
    assert {model.label(t)["lang"] for t in ("½", "²", "Ⅷ½ ①", "½ 12")} == {"und"}
    assert model.label("taka½moro") == model.label("taka moro")


def test_a_language_with_many_copies_is_learned(spark):
    copies = [(f"taka moro lipa {i}", "aa") for i in range(50)] * 1000
    others = [(f"schwen plent drisch {i}", "bb") for i in range(3000)]
    model = languages.train(spark.createDataFrame(copies + others, "text string, lang string"))
    assert model.langs == ["aa", "bb"] and model.label("lipa taka")["lang"] == "aa"


def test_best_path_matches_all_paths():
    rng = np.random.default_rng(6)
    for _ in range(200):
        scores = rng.normal(0, 2, (6, 3))
        penalty = rng.uniform(0, 4)
        value = lambda path: sum(scores[i, p] for i, p in enumerate(path)) - penalty * np.count_nonzero(np.diff(path))
        best = max(value(p) for p in itertools.product(range(3), repeat=6))
        assert np.isclose(value(languages.best_path(scores, penalty)), best)
