"""Overlapping viewings on two devices, with a stop after every arrival."""

import datetime as dt
import random

from tessera.streaming.devices import overlaps, read_parallel_devices, start_parallel_devices
from tessera.streaming.viewing import viewing_stream
from tests import builders as B

T = dt.datetime(2026, 1, 5)


def made_up_deliveries():
    """Viewings of few members over six weeks, made up for the test, some delivered again or far too late."""
    rng = random.Random(4)
    rows = []
    for i in range(900):
        start = T + dt.timedelta(hours=rng.randrange(1000), seconds=rng.choice([0, 0, rng.randrange(3600)]))
        seconds = rng.choice([None, float("nan"), 0.5, 1.9, 3600.0, 7200.7, 50_000.0, 86_400.0, 86_401.0])
        lag = rng.choice([-1, 0, 60, 86_400, 14 * 86_400, 14 * 86_400 + 1])
        row = dict(viewing_id=i, member_id=rng.choice([None, 1, 1, 2]), device_id=rng.choice([None, 1, 2, 3]),
                   seconds=seconds, started_at=start, ingested_at=start + dt.timedelta(seconds=lag))
        rows.append(row)
        if rng.random() < 0.3:
            again = row["ingested_at"] + dt.timedelta(seconds=rng.choice([0, 30, 86_400 * 5]))
            # A later delivery with other values doesn't count.
            rows.append(row | dict(ingested_at=again) | (dict(seconds=9000.0, member_id=1) if again > row["ingested_at"] else {}))
    return sorted(rows, key=lambda r: r["ingested_at"])


def brute(rows):
    first = {}
    for r in rows:
        first.setdefault(r["viewing_id"], r)
    runs = []
    for r in first.values():
        lag = r["ingested_at"] - r["started_at"]
        if r["member_id"] and r["device_id"] and dt.timedelta(0) <= lag <= dt.timedelta(days=14):
            if r["seconds"] and 1 <= r["seconds"] <= 86_400:
                runs.append((r, r["started_at"] + dt.timedelta(seconds=int(r["seconds"]))))
    found = set()
    for a, a_end in runs:
        for b, b_end in runs:
            begin, end = max(a["started_at"], b["started_at"]), min(a_end, b_end)
            if a["viewing_id"] < b["viewing_id"] and a["member_id"] == b["member_id"] and begin < end:
                if a["device_id"] != b["device_id"]:
                    found.add((a["member_id"], a["viewing_id"], b["viewing_id"], a["device_id"], b["device_id"], begin, end))
    return found


def test_pairs_match_brute_force_after_stops(spark, tmp_path):
    rows = made_up_deliveries()
    expected = brute(rows)
    assert len(expected) > 50
    land, table, checkpoint = (str(tmp_path / n) for n in ("land", "pairs", "checkpoint"))
    for i in range(5):
        part = rows[i * len(rows) // 5 : (i + 1) * len(rows) // 5]
        B.viewings(spark, part).coalesce(1).write.parquet(f"{land}/arrival-{i}")
        stream = viewing_stream(spark, land, recursiveFileLookup="true")
        start_parallel_devices(stream, table, checkpoint).awaitTermination()
    found = [tuple(r) for r in read_parallel_devices(spark, table).collect()]
    assert len(found) == len(expected)
    assert set(found) == expected
    # Viewings that ended long ago are forgotten: most of them by the fourth arrival, all by the last.
    kept = [spark.read.parquet(f"{checkpoint}/recent/batch_id={i}").count() for i in (3, 4)]
    assert 0 < kept[0] < 450
    assert kept[1] == 0


def test_viewings_are_not_sent_to_every_task(spark, capsys):
    few = spark.range(9).selectExpr(
        "id as viewing_id", "id % 2 as member_id", "id as device_id",
        "timestamp_ntz'2026-01-01' as started_at", "timestamp_ntz'2026-01-02' as ended_at",
    )
    overlaps(few, few).explain()
    assert "Broadcast" not in capsys.readouterr().out
