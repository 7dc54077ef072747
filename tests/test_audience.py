"""Jobs on viewing times, on small hand-built viewings."""

import datetime as dt

from tessera.plans import audience, sales, text
from tests import builders

DAY = dt.datetime(2026, 1, 5)


def _at(hour, minute=0, day=0):
    return DAY + dt.timedelta(days=day, hours=hour, minutes=minute)


def test_a_sitting_ends_after_a_longer_pause(spark):
    clean = builders.viewings(spark, [
        {"started_at": _at(10), "seconds": 3600.0, "completed": 1},
        {"started_at": _at(10, 10), "seconds": 60.0, "title_id": 2},
        {"started_at": _at(11, 30), "seconds": float("nan"), "title_id": None},  # the pause is exactly 30 minutes
        {"started_at": _at(12, 1), "seconds": -5.0},
        {"started_at": _at(12, 1), "member_id": None},
    ])
    rows = audience.member_viewing_sessions(clean).orderBy("session_start").collect()
    assert [tuple(r) for r in rows] == [
        (1, _at(10), _at(11, 30), 3, 2, 1),
        (1, _at(12, 1), _at(12, 1), 1, 1, 0),
    ]


def test_peak_counts_what_runs_at_one_moment(spark):
    clean = builders.viewings(spark, [
        {"started_at": _at(10), "seconds": 3600.0},
        {"started_at": _at(11), "seconds": 3600.0},
        {"started_at": _at(23), "seconds": 7200.0, "member_id": 2},
        {"started_at": _at(23, 30), "seconds": 1800.0, "member_id": 3},  # ends at midnight
        {"started_at": _at(9, day=3), "seconds": 90_000.0},  # longer than a day: never runs
    ])
    rows = audience.peak_concurrent_viewings(clean).orderBy("day").collect()
    assert [tuple(r) for r in rows] == [
        (DAY.date(), 2, _at(23, 30)),
        (_at(0, day=1).date(), 1, _at(0, day=1)),
    ]


def test_retention_by_week_of_first_viewing(spark):
    clean = builders.viewings(spark, [
        {"member_id": 1, "started_at": _at(0)},
        {"member_id": 1, "started_at": _at(0, day=14)},
        {"member_id": 2, "started_at": _at(23, day=6)},
        {"member_id": 3, "started_at": _at(0, day=7)},
    ])
    rows = audience.member_retention_by_cohort(clean).orderBy("cohort_week", "weeks_later").collect()
    assert [tuple(r) for r in rows] == [
        (DAY.date(), 0, 2, 2, 1.0),
        (DAY.date(), 2, 2, 1, 0.5),
        (_at(0, day=7).date(), 0, 1, 1, 1.0),
    ]


def test_viewing_counts_for_the_plan_of_its_time(spark):
    versions = builders.members(spark, [
        {"member_id": 1, "plan": "Standard", "updated_at": _at(0)},
        {"member_id": 1, "plan": "Premium", "updated_at": _at(12)},
    ])
    times = [_at(0, day=-1), _at(0), _at(11, 59), _at(12)]
    clean = builders.viewings(spark, [{"started_at": t} for t in times] + [{"member_id": 9}])
    rows = audience.hours_by_plan_at_viewing_time(clean, versions).orderBy("plan").collect()
    assert [tuple(r) for r in rows] == [("Premium", 1, 1, 1.0, 0), ("Standard", 2, 1, 2.0, 2)]


def test_index_lists_each_line_once(spark):
    lines = builders.text_lines(spark, ["River, river stone", "none", "the RIVER"])
    rows = {r.word: (r.lines, r.occurrences) for r in text.corpus_inverted_index(lines).collect()}
    assert rows == {"river": ([1, 3], 3), "stone": ([1], 1)}


def test_distinctive_words_are_not_in_every_file(spark):
    lines = builders.text_lines(spark, ["river river stone"]).unionAll(
        builders.text_lines(spark, ["stone cloud"], file="corpus_b.txt")
    )
    rows = text.distinctive_words_per_file(lines).orderBy("file").collect()
    assert [tuple(r) for r in rows] == [
        ("corpus_a.txt", 1, "river", 2, 1, 1.386294361),
        ("corpus_b.txt", 1, "cloud", 1, 1, 0.693147181),
    ]


def test_products_in_the_same_order(spark):
    lines = [
        builders.store_record(i, order_id=order, product=product)
        for i, (order, product) in enumerate([("o1", "b"), ("o1", "a"), ("o1", "a"), ("o2", "a"), ("o3", "c"), ("o4", "c")])
    ]
    bought = sales.products_bought_together(sales.load_store_rows(builders.store_lines(spark, lines)))
    assert [tuple(r) for r in bought.collect()] == [("a", "b", 1, 2.0)]


def test_equal_customers_score_the_same(spark):
    bought = [("c1", "1/5/26", "1"), ("c2", "1/5/26", "1"), ("c3", "1/9/26", "7"), ("c4", "13/9/26", "7")]
    lines = [
        builders.store_record(i, order_id=f"o{i}", customer_id=c, date=d, sales=s) for i, (c, d, s) in enumerate(bought)
    ]
    scored = sales.customer_rfm_segments(sales.load_store_rows(builders.store_lines(spark, lines)))
    assert [tuple(r) for r in scored.orderBy("customer_id").collect()] == [
        ("c1", 4, 1, 1.0, 1, 1, 1),
        ("c2", 4, 1, 1.0, 1, 1, 1),
        ("c3", 0, 1, 7.0, 4, 1, 4),
    ]
