"""Learned models: recommendation lists are complete and exclude what was
watched; clusters cover every known member; scores are probabilities."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tessera.plans import learning
from tessera.plans.common import current_titles, viewings
from tessera.sources import tables
from tests.conftest import data_root


def test_recommendations_are_full_unwatched_catalogue_titles(spark):
    root = data_root("sf0.001")
    vf, td = tables.viewing_fact(spark, root), tables.title_dim(spark, root)
    recs = learning.title_recommendations(vf, td).collect()
    catalog = {r.title_id for r in current_titles(td).select("title_id").collect()}
    v = viewings(vf, ["member_id", "title_id"]).filter(
        F.col("member_id").isNotNull() & F.col("title_id").isNotNull()
    )
    watched = {}
    for r in v.select("member_id", "title_id").distinct().collect():
        watched.setdefault(r.member_id, set()).add(r.title_id)
    by_member = {}
    for r in recs:
        by_member.setdefault(r.member_id, []).append(r)
    assert set(by_member) <= set(watched)
    for member, rows in by_member.items():
        titles = [r.title_id for r in sorted(rows, key=lambda r: r["rank"])]
        assert [r["rank"] for r in sorted(rows, key=lambda r: r["rank"])] == list(range(1, len(rows) + 1))
        assert len(set(titles)) == len(titles)
        assert set(titles) <= catalog - watched[member]
        assert len(titles) == min(10, len(catalog - watched[member]))
        scores = [r.score for r in sorted(rows, key=lambda r: r["rank"])]
        assert scores == sorted(scores, reverse=True)


def test_clusters_and_probabilities(spark):
    root = data_root("sf0.001")
    clusters = learning.run_member_taste_clusters(spark, root)
    assert clusters.filter(~F.col("cluster").between(0, 5)).count() == 0
    assert clusters.count() == clusters.select("member_id").distinct().count()
    scored = learning.run_completion_classifier(spark, root)
    bad = scored.filter(~F.col("probability").between(0.0, 1.0) | F.col("probability").isNull())
    assert bad.count() == 0
    clean = tables.viewing_fact(spark, root).select("viewing_id").distinct()
    assert scored.select("viewing_id").distinct().count() == scored.count() == clean.count()


def test_best_titles_match_brute_force(monkeypatch):
    monkeypatch.setattr(learning, "TITLES_AT_ONCE", 16)
    rng = np.random.default_rng(3)
    # Lengths fall quickly, so that the search ends early; whole numbers make ties.
    factors = np.round(rng.normal(size=(200, 4)) * 40 / np.arange(1, 201)[:, None]).astype(np.float32)
    table = pd.DataFrame({"title_id": rng.permutation(200), "item": np.arange(200), "features": list(factors)})
    ids, _, titles = learning.by_length(table, 4)
    members = np.round(rng.normal(size=(30, 4)) * 5).astype(np.float32)
    members[0] = 0
    seen = np.nonzero(rng.random((30, 200)) < 0.3)
    seen = np.append(seen[0], np.full(200, 1)), np.append(seen[1], np.arange(200))  # member 1 saw everything
    row, title, score = learning.best_titles(members, titles, seen, ids, 10)
    watched, products = set(zip(*map(np.ndarray.tolist, seen), strict=True)), members @ titles.T
    for m in range(30):
        left = sorted((-products[m, t], ids[t]) for t in range(200) if (m, t) not in watched)[:10]
        assert [(-s, ids[t]) for r, t, s in zip(row, title, score, strict=True) if r == m] == left


def test_training_tasks_hold_a_bounded_number_of_viewings(spark):
    parts = learning.spread(spark.range(5000).coalesce(1), rows=100)
    sizes = parts.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) <= 110
