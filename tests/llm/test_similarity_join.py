"""The similarity join against a brute-force comparison of all shingle sets."""

import numpy as np
import pytest

from tessera.llm import similarity_join as module
from tessera.llm.similarity_join import layout, signature_keys, similar_documents
from tests.llm.test_near_duplicates import brute, made_up_texts


@pytest.mark.parametrize(("meetings", "small"), [(0, 8), (0, 2), (2, 8)])
@pytest.mark.parametrize(("size", "percent"), [(5, 80), (3, 90)])
def test_components_match_brute_force(spark, monkeypatch, size, percent, meetings, small):
    monkeypatch.setattr(module, "MEETINGS", meetings)
    monkeypatch.setattr(module, "SMALL_BUCKET", small)
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, key string, n int").repartition(3)
    found = similar_documents(docs, shingle_words=size, percent=percent)
    assert {tuple(r) for r in found.collect()} == {r[:3] for r in brute(rows, size, percent)}


@pytest.mark.parametrize("size", [1, 3, 4, 9, 26, 30, 60, 150, 400, 3000])
def test_linked_sets_share_a_signature(size):
    rng = np.random.default_rng(size)
    for trial in range(60):
        # The least similar pairs that are linked: one set within the other, or both of equal size.
        inner = rng.integers(0, 1 << 64, size, np.uint64)
        if trial % 2:
            other = np.concatenate([inner, rng.integers(0, 1 << 64, size // 4, np.uint64)])
        else:
            other = np.concatenate([inner[size // 9 :], rng.integers(0, 1 << 64, size // 9, np.uint64)])
        keys = [set(signature_keys(np.sort(s), 80).tolist()) for s in (inner, other)]
        assert keys[0] & keys[1]


def test_signatures_are_few_and_selective():
    rng = np.random.default_rng(1)
    common = rng.integers(0, 1 << 64, 40, np.uint64)
    seen, texts = set(), 300
    for _ in range(texts):
        keys = signature_keys(np.sort(np.concatenate([common, rng.integers(0, 1 << 64, 260, np.uint64)])), 80)
        assert len(keys) <= 2 * module.MOST_SIGNATURES
        seen |= set(keys.tolist())
    # 300 texts with a passage in common make 45,000 pairs; few of them meet.
    assert len(seen) > texts * len(keys) * 0.98
    for low in (1, 10, 100, 1000, 100_000):
        partitions, parts, left_out, share, _ = layout(low, 100 * low // 80, 80)
        assert 0 <= left_out < parts and 0 < share <= 1 and partitions >= 1


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert similar_documents(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(2, "a b c"), (2, "a b c"), (1, "A b  c"), (None, "a b c"), (5, None), (4, " ")], schema)
    assert sorted(map(tuple, similar_documents(docs).collect())) == [(1, 1, 1), (2, 1, 1), (2, 1, 1), (4, 0, 4), (5, 0, 5)]
