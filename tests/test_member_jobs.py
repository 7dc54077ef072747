"""Erasure of former members and the risk that members stop watching."""

import datetime as dt
import logging
import random

import pytest
from pyspark.sql import functions as F

from tessera.plans.churn import churn_risk, fit_churn, habits, member_days, run_member_churn_risk
from tessera.plans.erasure import erase_former_members
from tessera.plans.viewing import hours_per_title
from tests import builders as B
from tests.conftest import data_root

START = dt.date(2026, 3, 1)


def test_erased_members_leave_no_trace_and_totals_stay(spark, tmp_path):
    newer = dt.datetime(2026, 1, 1)
    members = B.members(spark, [
        {"member_id": 1}, {"member_id": 1, "status": "Résilié", "updated_at": newer},
        {"member_id": 2, "status": "Résilié"}, {"member_id": 2, "updated_at": newer},
        {"member_id": 3, "status": "résilié"}, {"member_id": None, "status": "Résilié"},
    ])
    viewings = B.viewings(spark, [{"member_id": m, "title_id": i % 2} for i, m in enumerate([1, 1, 2, 3, None, 9])])
    paths = [str(tmp_path / name) for name in ("viewings", "members", "viewings-again", "members-again")]
    assert erase_former_members(viewings, members, *paths[:2]) == {"viewings changed": 2, "member rows removed": 2}
    kept, known = (spark.read.parquet(p) for p in paths[:2])
    links = {r.viewing_id: (r.member_id, r.device_id, r.location_id) for r in kept.collect()}
    assert links == {1: (None,) * 3, 2: (None,) * 3, 3: (2, 1, 1), 4: (3, 1, 1), 5: (None, 1, 1), 6: (9, 1, 1)}
    assert {r.member_id for r in known.collect()} == {2, 3, None}
    titles = B.titles(spark, [{"title_id": 0}, {"title_id": 1}])
    assert set(hours_per_title(kept, titles).collect()) == set(hours_per_title(viewings, titles).collect())
    # Once more changes nothing.
    assert set(erase_former_members(kept, known, *paths[2:]).values()) == {0}
    assert set(spark.read.parquet(paths[2]).collect()) == set(kept.collect())


def made_up_viewings(spark, stop_share=0.3):
    """Members made up for the test: some watch less and less and stop, the others go on."""
    rng = random.Random(8)
    rows = []
    for member in range(300):
        stops = rng.random() < stop_share
        end = rng.choice([-25, -12]) if stops else 14
        rows += [
            {"member_id": member, "started_at": dt.datetime(2026, 3, 1) + dt.timedelta(days=d, hours=5)}
            for d in range(-60, end) if rng.random() < 0.4
        ]
    return B.viewings(spark, [r | {"viewing_id": i} for i, r in enumerate(rows)])


def test_risk_tells_who_stops_and_uses_the_past_only(spark, tmp_path):
    days = member_days(made_up_viewings(spark)).cache()
    members = B.members(spark, [{"member_id": m} for m in range(200)])
    model = fit_churn(habits(days, members, START - dt.timedelta(days=14)), str(tmp_path / "model"))
    found = {r.member_id: r for r in churn_risk(model, habits(days, members, START)).collect()}
    assert len(found) == 300
    pairs = [(a.risk, b.risk) for a in found.values() for b in found.values() if a.stopped and not b.stopped]
    assert sum((a > b) + (a == b) / 2 for a, b in pairs) / len(pairs) > 0.9
    past = habits(days.filter(F.col("day") < START), members, START)
    later = B.members(spark, [{"member_id": 5, "status": "Résilié", "updated_at": dt.datetime(2026, 3, 1)}])
    blind = {r.member_id: r.risk for r in churn_risk(model, habits(days, members.union(later), START)).collect()}
    assert blind == {m: r.risk for m, r in found.items()}
    assert {r.member_id: r.risk for r in churn_risk(model, past).collect()} == blind


def test_risk_without_anything_to_learn_from(spark, tmp_path):
    none = member_days(B.viewings(spark, []))
    assert fit_churn(habits(none, B.members(spark, []), START), str(tmp_path / "none")) is None
    days = member_days(B.viewings(spark, [{"member_id": 1}]))
    known = habits(days, B.members(spark, []), START)
    assert [tuple(r) for r in churn_risk(None, known).collect()] == [(1, True, 0.5)]
    # All members have the same outcome.
    assert 0 <= churn_risk(fit_churn(known, str(tmp_path / "model")), known).first().risk <= 1


@pytest.mark.parametrize("root", ["sf0.001", "sf0.01", "odd"])
def test_churn_risk_of_the_last_fortnight(spark, root, caplog):
    with caplog.at_level(logging.INFO):
        found = run_member_churn_risk(spark, data_root(root))
        rows = found.collect()
    assert found.columns == ["member_id", "stopped", "risk"]
    assert len({r.member_id for r in rows}) == len(rows)
    assert all(0 <= r.risk <= 1 for r in rows)
    stopped = [r.risk for r in rows if r.stopped]
    stayed = [r.risk for r in rows if not r.stopped]
    area = sum((a > b) + (a == b) / 2 for a in stopped for b in stayed) / max(1, len(stopped) * len(stayed))
    print(root, len(stopped), len(stayed), area, caplog.messages)
    if min(len(stopped), len(stayed)) >= 50:
        assert area >= 0.6
