"""Phrase and proximity search against plain loops over the words."""

import random

import pytest

from tessera.llm import phrase_index
from tessera.llm.phrase_index import build_index, phrase_matches, proximity_matches
from tessera.llm.words import LETTERS_AND_DIGITS, split_words

ITEMS = "text string, item_id long"


def words(text):
    return split_words(text, LETTERS_AND_DIGITS)


def brute(text, items, window):
    own, hit, found = words(text), set(), set()
    for item_text, item in items:
        asked = words(item_text)
        size = min(window, len(asked))
        for i in range(len(asked) - size + 1 if size else 0):
            for j in range(len(own) - size + 1):
                if own[j : j + size] == asked[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(item)
    return len(own), sorted(hit), sorted(map(str, found - {None}))


@pytest.fixture
def corpus():
    """Few different words, made up so that windows often repeat."""
    rng = random.Random(7)
    vocabulary = ["a", "b", "c", "of", "the", "é"] + [f"w{i}" for i in range(40)]
    items = [(" ".join(rng.choices(vocabulary, k=n)), i) for i, n in enumerate([1, 2, 4, 4, 5, 9, 12, 30])]
    items += [("", 90), (None, 91), ("?!", 92), (items[5][0], 93), ("the of the w1", None)]
    texts = [None, "", "...", "A-b_c", "the of THE, w1!"]
    for n in (3, 20, 60, 400):
        for _ in range(6):
            text = rng.choices(vocabulary, k=n)
            text[n // 2 : n // 2] = rng.choice(items[:8])[0].upper().split()
            texts.append(rng.choice([" ", "\n", ", "]).join(text))
    return texts, items


@pytest.mark.parametrize("query_bytes", [32 << 20, 60])
def test_phrases_match_brute_force(spark, corpus, monkeypatch, query_bytes):
    monkeypatch.setattr(phrase_index, "QUERY_BYTES", query_bytes)
    texts, items = corpus
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, terms int")
    index = build_index(docs.repartition(2), segment_words=300)
    assert index.count() > 2
    found = phrase_matches(index, spark.createDataFrame(items, ITEMS), window=4).collect()
    assert len(found) == len(texts)
    for row in found:
        hit = [i for s in row["spans"] for i in range(s["start"], s["end"])]
        assert (row["n_words"], hit, row["items"]) == brute(texts[row["doc_id"]], items, 4)


def test_proximity(spark, corpus):
    texts, _ = corpus
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    index = build_index(docs, segment_words=200)
    asked = ["w1 w2", "the", "w3 é w4", "absent the", ""]
    found = proximity_matches(index, spark.createDataFrame(list(zip(asked, range(5))), ITEMS), within=9).collect()
    expected = set()
    for item, query in enumerate(asked):
        need = set(words(query))
        for doc, text in enumerate(texts):
            own = words(text)
            for start in (i for i, w in enumerate(own) if w in need):
                ends = (e for e in range(start + 1, min(len(own), start + 9) + 1) if need <= set(own[start:e]))
                if end := next(ends, None):
                    expected.add((str(item), doc, start, end))
    assert len(found) == len(expected) > 20
    assert {tuple(r) for r in found} == expected


def test_empty_tables(spark, corpus):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame(corpus[1], ITEMS)
    assert phrase_matches(build_index(docs), items).count() == 0
    some = build_index(spark.createDataFrame([(None, "a b"), (None, None)], docs.schema))
    assert phrase_matches(some, items.limit(0)).select("n_words", "spans").collect() == [(2, []), (0, [])]
