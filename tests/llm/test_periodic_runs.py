"""Periodic runs against a plain search of every period."""

import random

import numpy as np
import pytest

from tessera.llm import periodic_runs as module
from tessera.llm.periodic_runs import periodic_runs, runs_in


def brute(words, min_length, min_periods):
    found = {}
    for q in range(1, len(words) // min_periods + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(min_length, min_periods * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def made_up_words(rng, length):
    """Prose with repeated stretches, some of them cut or spoilt by one word."""
    words = [rng.choice("abcdefghij") for _ in range(rng.randrange(length))]
    for _ in range(rng.randrange(4)):
        unit = [rng.choice("abcxyz") for _ in range(rng.choice([1, 2, 3, 7, 12, 40]))]
        block = unit * rng.randrange(2, 9)
        block = block[rng.randrange(len(unit)) : len(block) - rng.randrange(len(unit))]
        if rng.random() < 0.3:
            block[rng.randrange(len(block))] = "z"
        at = rng.randrange(len(words) + 1)
        words[at:at] = block * rng.choice([1, 1, 3])
    return words


@pytest.mark.parametrize(("min_length", "min_periods"), [(24, 3), (6, 2), (5, 3), (40, 4)])
def test_runs_match_brute_force(min_length, min_periods):
    rng = random.Random(min_length)
    for _ in range(60):
        texts = [made_up_words(rng, 120) for _ in range(rng.randrange(1, 9))]
        texts += rng.choices(texts, k=2)
        hashes = [np.array([ord(w) for w in t], np.uint64) for t in texts]
        assert runs_in(hashes, min_length, min_periods) == [brute(t, min_length, min_periods) for t in texts]


def test_very_long_texts():
    words = np.ones(300_000, np.uint64)
    assert runs_in([words], 24, 3) == [[(0, 300_000, 1)]]
    line = np.arange(50, dtype=np.uint64)
    words = np.concatenate([np.tile(line, 4000), line[:2] + np.uint64(77), np.tile(line, 3)])
    assert runs_in([words], 24, 3) == [[(0, 200_000, 50), (200_002, 150, 50)]]


@pytest.mark.parametrize("grammar_words", [10, 1 << 18])
def test_collapsed_texts(spark, grammar_words):
    schema = "text string, doc_id long, runs int, id string"
    stuck = "Start " + "so on and " * 9 + "end"
    texts = [(stuck, 1), (stuck, 1), (None, 2), ("", None), (" a  b\ta\n", 3), ("é " * 30 + "\x00", 4)]
    docs = spark.createDataFrame([(*t, 0, "x") for t in texts], schema)
    found = periodic_runs(docs, grammar_words=grammar_words).collect()
    key = lambda r: (r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found), key=key) == [
        (None, 0, [], ""),
        (1, 29, [(1, 27, 3)], "Start so on and end"),
        (1, 29, [(1, 27, 3)], "Start so on and end"),
        (2, 0, [], ""),
        (3, 3, [], "a b a"),
        (4, 31, [(0, 30, 1)], "é \x00"),
    ]
    assert periodic_runs(docs.limit(0)).count() == 0


def test_periods_are_examined_in_parts(monkeypatch):
    monkeypatch.setattr(module, "_AT_ONCE", 7)
    rng = random.Random(9)
    texts = [made_up_words(rng, 200) for _ in range(5)]
    hashes = [np.array([ord(w) for w in t], np.uint64) for t in texts]
    assert runs_in(hashes, 24, 3) == [brute(t, 24, 3) for t in texts]
