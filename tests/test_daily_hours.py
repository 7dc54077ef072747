"""The stored table of hours per day and title equals a full computation after every batch."""

import datetime as dt
import random
from pathlib import Path

import pytest

from tessera.plans.daily_hours import read_daily_hours, refresh_daily_hours
from tests import builders as B


def delivered(rng, n):
    """Deliveries made up for the test: late ones, repeats with other values, missing titles."""
    rows = []
    for i in range(n):
        start = B.T0 + dt.timedelta(hours=rng.randrange(24 * 6))
        row = {"viewing_id": rng.randrange(n // 2), "title_id": rng.choice([None, 1, 1, 2, 3]), "started_at": start}
        seconds = rng.choice([None, float("nan"), -60.0, 0.0, 1800.0, 7200.0])
        rows.append(row | {"seconds": seconds, "ingested_at": start + dt.timedelta(hours=rng.randrange(200), seconds=i)})
    return rows


def expected(rows):
    first = {}
    for r in rows:
        if r["viewing_id"] not in first or r["ingested_at"] < first[r["viewing_id"]]["ingested_at"]:
            first[r["viewing_id"]] = r
    found = {}
    for r in first.values():
        if r["title_id"] is not None:
            found.setdefault((r["started_at"].date(), r["title_id"]), []).append(r["seconds"])
    finite = {k: [s for s in v if s is not None and s == s] for k, v in found.items()}
    return {(*k, len(v), sum(finite[k]) / 3600 if finite[k] else None) for k, v in found.items()}


@pytest.mark.parametrize("in_order", [True, False])
def test_batches_give_the_full_result(spark, tmp_path, in_order):
    rng = random.Random(4)
    rows = delivered(rng, 120)
    if in_order:
        rows.sort(key=lambda r: r["ingested_at"])
    store, seen = str(tmp_path / "store"), []
    assert read_daily_hours(spark, store).count() == 0
    for batch in (rows[:50], [], rows[50:90], rows[40:90], rows[90:]):
        seen += batch
        refresh_daily_hours(B.viewings(spark, batch), store)
        assert {tuple(r) for r in read_daily_hours(spark, store).collect()} == expected(seen)


def test_only_changed_days_are_written(spark, tmp_path):
    day = lambda n, **more: {"viewing_id": n, "started_at": B.T0 + dt.timedelta(days=n), "ingested_at": B.T0 + dt.timedelta(days=9), **more}
    refresh_daily_hours(B.viewings(spark, [day(1), day(2), day(3)]), str(tmp_path))
    refresh_daily_hours(B.viewings(spark, [day(2) | {"viewing_id": 7}]), str(tmp_path))
    written = lambda n: sorted(p.name for p in Path(tmp_path, "hours", f"refresh={n}").glob("day=*"))
    assert written(1) == ["day=2026-01-06", "day=2026-01-07", "day=2026-01-08"] and written(2) == ["day=2026-01-07"]
    # A repeated batch writes nothing, and an interrupted refresh is never read.
    before = {tuple(r) for r in read_daily_hours(spark, str(tmp_path)).collect()}
    refresh_daily_hours(B.viewings(spark, [day(1), day(2)]), str(tmp_path))
    assert not Path(tmp_path, "hours", "refresh=3").exists()
    spark.createDataFrame([(1, 99, 9.9)], "title_id long, viewings long, hours double").write.parquet(f"{tmp_path}/hours/refresh=3/day=2026-01-07")
    assert {tuple(r) for r in read_daily_hours(spark, str(tmp_path)).collect()} == before
    # An earlier delivery that comes late moves its viewing to another day.
    refresh_daily_hours(B.viewings(spark, [day(3, viewing_id=1, ingested_at=B.T0)]), str(tmp_path))
    assert {(r.day.day, r.viewings) for r in read_daily_hours(spark, str(tmp_path)).collect()} == {(7, 2), (8, 2)}
