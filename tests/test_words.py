"""Misspellings and fixed expressions against plain loops."""

import math
import random
import re
from collections import Counter

from tessera.plans.words import misspelt_corpus_words, word_collocations
from tests import builders as B


def neighbours(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_misspellings_match_brute_force(spark):
    rng = random.Random(1)
    words = ["École", "maison", "belle", "bellle", "balle", "Maisons"]
    made_up = []
    for w in words * 3:
        i = rng.randrange(len(w))
        made_up += [w[:i] + w[i + 1 :], w[:i] + rng.choice("aeé") + w[i + 1 :], w[:i] + rng.choice("lx") + w[i:]]
    lines = [f"l'{w}, {rng.choice(made_up)}-{w.upper()}" for w in words for _ in range(rng.choice([3, 12, 40]))]
    lines += made_up + ["", " ", "quatre 12345", "masion"]
    counts = Counter(w.lower() for line in lines for w in re.findall(r"[^\W\d_]+", line) if len(w) >= 5)
    expected = set()
    for w, n in counts.items():
        near = sorted((-m, v) for v, m in counts.items() if neighbours(w, v))
        if near and -near[0][0] >= 10 * n:
            expected.add((w, n, near[0][1], -near[0][0]))
    assert len(expected) > 10
    assert {tuple(r) for r in misspelt_corpus_words(B.text_lines(spark, lines)).collect()} == expected


def test_collocations_match_a_plain_loop(spark):
    rng = random.Random(2)
    # A planted expression among words drawn at random, made up for the test.
    lines = [" ".join(rng.choice(["Au revoir", "au", "revoir", "le", "la", "12", "l'eau"]) for _ in range(12)) for _ in range(60)]
    lines += ["", "seul", " !? "]
    pairs = Counter()
    for line in lines:
        words = [w for w in (re.sub("[^a-zA-Z]", "", t).lower() for t in line.split()) if w]
        pairs.update(zip(words, words[1:]))
    total = sum(pairs.values())
    first, second = Counter(), Counter()
    for (a, b), n in pairs.items():
        first[a] += n
        second[b] += n
    expected = {}
    for (a, b), n in pairs.items():
        if n >= 10 and n * total > first[a] * second[b]:
            score = 0.0
            for row, in_row in ((first[a], True), (total - first[a], False)):
                for column, in_column in ((second[b], True), (total - second[b], False)):
                    seen = {(1, 1): n, (1, 0): first[a] - n, (0, 1): second[b] - n, (0, 0): total - first[a] - second[b] + n}[in_row, in_column]
                    score += seen * math.log(seen * total / (row * column)) if seen else 0
            expected[a, b] = (n, 2 * score)
    found = {(r.first_word, r.second_word): (r["count"], r.score) for r in word_collocations(B.text_lines(spark, lines)).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k][0] == expected[k][0] and abs(found[k][1] - expected[k][1]) < 1e-3 for k in found)
    assert max(found, key=lambda k: found[k][1]) == ("au", "revoir")
