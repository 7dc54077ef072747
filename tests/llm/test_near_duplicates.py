"""Components against a brute-force comparison of all shingle sets."""

import random

import numpy as np
import pytest

from tessera.llm.near_duplicates import linked_groups, near_duplicates
from tessera.llm.words import split_words


def brute(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = split_words(text)
        k = min(size, len(words))
        sets[i] = {tuple(words[j : j + k]) for j in range(len(words) - k + 1)} if k else set()
    component = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = component[i], component[j]
                component = {k: min(a, b) if c in (a, b) else c for k, c in component.items()}
    return {(i, len(sets[i]), component[i], i == component[i]) for i in sets}


def made_up_texts():
    """Copies with growing numbers of changed words, made up for the test."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = [None, "", "  \n", "One", "one", "one two", "ONE  two", "é è", "É è", "x " * 5000, "x " * 4000]
    for length in (8, 30, 200, 900):
        for _ in range(4):
            base = rng.choices(vocabulary, k=length)
            texts.append(" ".join(base))
            for share in (0, 0.005, 0.01, 0.02, 0.03, 0.05, 0.08):
                words = [rng.choice(vocabulary) if rng.random() < share else w for w in base]
                texts.append(" ".join(words))
    texts += [f"{texts[-1]} {i}" for i in range(40)]
    rng.shuffle(texts)
    return [(i * 7 + 3, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("block", [2_000_000, 4_000])
@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_components_match_brute_force(spark, size, percent, block):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, id string, bands int")
    found = near_duplicates(docs, shingle_words=size, percent=percent, block_shingles=block)
    assert {tuple(r) for r in found.collect()} == brute(rows, size, percent)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(2, "a b c"), (2, "a b c"), (1, "A b  c"), (None, "a b c")], schema)
    assert sorted(map(tuple, near_duplicates(docs).collect())) == [(1, 1, 1, True), (2, 1, 1, False), (2, 1, 1, False)]


def test_groups_with_rare_and_common_elements():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**60, 300).astype(np.uint64)
    sets = []
    for i in range(80):
        keep = base[rng.random(300) > 0.12 * rng.random()] if i % 2 else rng.integers(0, 900, 60).astype(np.uint64)
        sets.append(np.unique(np.append(keep, rng.integers(0, 2**60, i % 9).astype(np.uint64))))
    labels = linked_groups(sets, 85)
    expected = list(range(80))
    for i in range(80):
        for j in range(i):
            a, b = set(sets[i].tolist()), set(sets[j].tolist())
            if 100 * len(a & b) >= 85 * len(a | b):
                expected = [expected[j] if x == expected[i] else x for x in expected]
    assert len({*zip(labels.tolist(), expected, strict=True)}) == len(set(labels.tolist())) == len(set(expected))
