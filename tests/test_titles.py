"""Shared audiences, smoothed completion rates and active members of any period."""

import datetime as dt
import random

from tessera.plans import titles
from tessera.plans.periods import daily_members, viewers_in_periods
from tessera.plans.titles import completion_rate_smoothed, titles_with_shared_audience
from tests import builders as B


def test_shared_audiences_match_brute_force(spark):
    rng = random.Random(5)
    # One title that everybody watched, members who watch nearly everything, and titles with one viewer.
    seen = {(1, m) for m in range(60)} | {(t, m) for t in range(2, 40) for m in range(5)}
    seen |= {(rng.randrange(2, 40), rng.randrange(60)) for _ in range(300)} | {(50, 7), (51, 7), (52, 8)}
    rows = [{"title_id": t, "member_id": m} for t, m in seen] * 2 + [{"title_id": None}, {"member_id": None}]
    audience = {}
    for t, m in seen:
        audience.setdefault(t, set()).add(m)
    expected = set()
    for a in audience:
        for b in audience:
            shared = len(audience[a] & audience[b])
            joint = len(audience[a] | audience[b])
            if a < b and 5 * shared >= joint:
                expected.add((a, b, len(audience[a]), len(audience[b]), shared, shared / joint))
    assert {tuple(r) for r in titles_with_shared_audience(B.viewings(spark, rows)).collect()} == expected


def test_audiences_that_meet_by_chance_are_not_compared_in_full(spark, monkeypatch):
    saved, save = {}, titles.saved_table
    monkeypatch.setattr(titles, "saved_table", lambda df, name: saved.setdefault(name, save(df, name)))
    rng = random.Random(8)
    rows = [{"title_id": t, "member_id": m} for t in range(60) for m in rng.sample(range(600), 30)]
    rows += [{"title_id": 60, "member_id": r["member_id"]} for r in rows[:20]]
    found = titles_with_shared_audience(B.viewings(spark, rows)).collect()
    assert (0, 60, 30, 20, 20) in {tuple(r)[:5] for r in found}
    assert saved["title-pairs"].count() < 300  # of 1,830 pairs, most of which share somebody


def completions(rng, spread):
    """Viewings made up for the test: titles of all sizes with rates around 40 %."""
    rows = []
    for t in range(300):
        rate = min(max(0.4 + rng.uniform(-spread, spread), 0), 1)
        rows += [{"title_id": t, "completed": int(rng.random() < rate)} for _ in range(rng.choice([1, 2, 5, 30, 200]))]
    return rows


def test_smoothed_rates_lie_between_and_predict_better(spark):
    for spread in (0.0, 0.35):
        rows = completions(random.Random(3), spread)
        rates, errors = completion_rate_smoothed(B.viewings(spark, rows + [{"title_id": None}, {"title_id": 999, "completed": None}]))
        found = rates.collect()
        overall = 100 * sum(r["completed"] for r in rows) / (len(rows) + 1)
        assert len(found) == 301
        for r in found:
            raw = 100 * r.completed / r.total
            assert min(raw, overall) - 1e-9 <= r.smoothed_rate <= max(raw, overall) + 1e-9
        assert errors["smoothed"] < errors["raw"]
    one, _ = completion_rate_smoothed(B.viewings(spark, [{"viewing_id": 10, "completed": 1}]))
    assert [tuple(r) for r in one.collect()] == [(1, 1, 1, 100.0, None)]
    assert completion_rate_smoothed(B.viewings(spark, []))[0].count() == 0


def test_members_of_any_period(spark):
    rng = random.Random(6)
    active = [(rng.choice([0, 1, 2, 9, 30, 31]), rng.randrange(3000)) for _ in range(9000)]
    rows = [{"member_id": m, "started_at": B.T0 + dt.timedelta(days=d)} for d, m in active] + [{"member_id": None}]
    summaries = daily_members(B.viewings(spark, rows))
    found = {(r.last_day, r.days): r.approx_members for r in viewers_in_periods(summaries, (1, 7, 28)).collect()}
    expected = {
        ((B.T0 + dt.timedelta(days=last)).date(), n): len({m for d, m in active if last - n < d <= last})
        for last in {d for d, _ in active}
        for n in (1, 7, 28)
    }
    assert found.keys() == expected.keys()
    assert all(abs(found[k] - expected[k]) <= 0.05 * expected[k] for k in found)
