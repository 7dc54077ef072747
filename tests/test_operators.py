"""Operators against brute-force versions on small inputs, including odd rows."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tessera.operators.heavy_hitters import misra_gries
from tessera.operators.ranking import top_n_per_group, with_position
from tessera.operators.versions import first_deliveries, latest_version


def test_with_position_numbers_a_total_order_across_partitions(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 50), f"w{i:04d}") for i in range(2000)]
    df = spark.createDataFrame(rows, "count int, token string").repartition(7)
    got = with_position(df, [F.col("count").desc(), F.col("token")]).collect()
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    by_position = sorted(got, key=lambda r: r.position)
    assert [r.position for r in by_position] == list(range(1, len(rows) + 1))
    assert [(r["count"], r.token) for r in by_position] == expected


def test_with_position_on_empty_input(spark):
    df = spark.createDataFrame([], "x int")
    assert with_position(df, [F.col("x")]).count() == 0


def test_latest_version_is_order_independent_and_idempotent(spark):
    rows = [(1, "a", 1), (1, "b", 3), (1, "b", 3), (2, "c", 2), (2, None, 5), (3, "d", 1)]
    df = spark.createDataFrame(rows, "id long, v string, updated_at int")
    once = sorted(tuple(r) for r in latest_version(df, "id").collect())
    shuffled = spark.createDataFrame(list(reversed(rows)), df.schema).repartition(3)
    again = sorted(tuple(r) for r in latest_version(latest_version(shuffled, "id"), "id").collect())
    assert once == again == [(1, "b", 3), (2, None, 5), (3, "d", 1)]


def test_first_deliveries_take_the_earliest_values_including_nulls(spark):
    rows = [(1, 10.0, 5), (1, None, 2), (1, 30.0, 9), (2, 7.0, 1)]
    df = spark.createDataFrame(rows, "viewing_id long, seconds double, ingested_at int")
    got = {r.viewing_id: (r.seconds, r.ingested_at) for r in first_deliveries(df, ["seconds", "ingested_at"]).collect()}
    assert got == {1: (None, 2), 2: (7.0, 1)}


def test_top_n_per_group(spark):
    rows = [("a", i, float(i % 4)) for i in range(20)] + [("b", 1, 1.0)]
    df = spark.createDataFrame(rows, "g string, id long, hours double")
    got = top_n_per_group(df, ["g"], [F.col("hours").desc(), F.col("id")], 3).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append((r["rank"], r.id))
    assert sorted(by_group["a"]) == [(1, 3), (2, 7), (3, 11)]
    assert by_group["b"] == [(1, 1)]


def test_misra_gries_error_is_bounded(spark):
    rng = random.Random(3)
    # A skewed vocabulary: a few words hold most occurrences.
    words = [f"w{min(int(rng.paretovariate(1.1)), 5000)}" for _ in range(60_000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    capacity = 50
    est = {r.item: r["count"] for r in misra_gries(df, "word", capacity).collect()}
    exact = Counter(words)
    bound = len(words) / (capacity + 1)
    for word, true_count in exact.items():
        guess = est.get(word, 0)
        assert 0 <= true_count - guess <= bound
    assert all(word in est for word, c in exact.items() if c > bound)
