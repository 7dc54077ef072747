"""Manifests against trees that a plain loop builds."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tessera.llm import dataset_manifest as module
from tessera.llm.dataset_manifest import dataset_manifest, proof_siblings, record_digest, root_from_proof

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, leaf string, position int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(record):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in record))


def tree(leaves):
    """The root, and the siblings of each leaf from the lowest level up."""
    level, under, siblings = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(level) > 1:
        runs = [range(i, min(i + 2, len(level))) for i in range(0, len(level), 2)]
        for run in runs:
            for i in run:
                for j in under[i]:
                    siblings[j] += [level[k] for k in run if k != i]
        under = [[j for i in run for j in under[i]] for run in runs]
        level = [digest("".join(level[i] for i in run)) for run in runs]
    return level[0], siblings


def brute(records):
    groups = {}
    for r in records:
        groups.setdefault(r[2], []).append((r[0] is not None, r[0] or 0, leaf_of(r)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf for *_, leaf in sorted(groups[g])]) for g in names]
    root, above = tree([subroot for subroot, _ in trees])
    found = []
    for g, (subroot, siblings), upper in zip(names, trees, above, strict=True):
        for (known, key, leaf), own in zip(sorted(groups[g]), siblings, strict=True):
            found.append((key if known else None, leaf, subroot, root, own + upper))
    return sorted(found, key=str)


def made_up_records(sizes):
    """Records made up for the test, in groups of the given sizes."""
    records = []
    for g, size in enumerate(sizes):
        lang = [None, "de", "é", "en", "z", ""][g % 6]
        start = len(records)
        records += [((start + i) * 3 % 1009, None if i % 5 == 1 else "web", lang, i if i % 7 else None, "ü" * (i % 4)) for i in range(size)]
    return records


@pytest.mark.parametrize("block_levels", [2, 10])
@pytest.mark.parametrize("sizes", [[1], [2], [3, 1, 1], [37, 1, 0, 8, 100, 5], [0, 129]])
def test_manifest_matches_a_plain_loop(spark, monkeypatch, sizes, block_levels):
    monkeypatch.setattr(module, "BLOCK_LEVELS", block_levels)
    records = made_up_records(sizes)
    found = dataset_manifest(spark.createDataFrame([(*r, "x", 0) for r in records], SCHEMA).repartition(3))
    checked = found.select("doc_id", "leaf", "subroot", "root", proof_siblings("proof"), root_from_proof("leaf", "proof").alias("folded"))
    rows = checked.collect()
    assert sorted((tuple(r)[:5] for r in rows), key=str) == brute(records)
    assert {r.folded for r in rows} == {rows[0].root}


def test_changed_records_are_found(spark):
    records = made_up_records([20, 0, 0, 9])
    docs = spark.createDataFrame([(*r, "x", 0) for r in records], SCHEMA)
    now = record_digest("doc_id", "source", "lang", F.col("n_chars") + F.when(F.col("doc_id") == 12, 1).otherwise(0), "text")
    found = dataset_manifest(docs.withColumn("now", now), keep=["doc_id", "now"])
    changed = found.filter(root_from_proof("now", "proof") != F.col("root"))
    assert [r.doc_id for r in changed.collect()] == [12]


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1, "x", "", 0)] * 3 + [(None, None, None, None, None, None, None)] * 2, SCHEMA)
    assert sorted((tuple(r)[:4] + (r[4],) for r in dataset_manifest(docs).withColumn("proof", proof_siblings("proof")).collect()), key=str) == brute(
        [(1, "a", "en", 1, "x")] * 3 + [(None,) * 5] * 2
    )
    empty = dataset_manifest(docs.limit(0))
    assert empty.columns == ["doc_id", "leaf", "subroot", "root", "proof"] and empty.count() == 0
