"""Streaming jobs on hand-built arrival files: restarts, repeats and late records."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from tessera.streaming import store as store_stream
from tessera.streaming import text as text_stream
from tessera.streaming import viewing as viewing_stream
from tessera.streaming.sinks import BatchTable
from tests import builders as B

T = dt.datetime(2026, 1, 5)


def _at(hour, minute=0):
    return T + dt.timedelta(hours=hour, minutes=minute)


def _land(spark, folder, rows, name):
    B.viewings(spark, rows).coalesce(1).write.parquet(f"{folder}/{name}")


def _fresh(tmp_path):
    return str(tmp_path / uuid.uuid4().hex[:8])


def test_hourly_hours_close_hours_once_and_drop_late_records(spark, tmp_path):
    base = _fresh(tmp_path)
    land, out, ck = f"{base}/land", f"{base}/hourly", f"{base}/ck"
    batches = [
        [dict(viewing_id=1, title_id=1, seconds=3600.0, started_at=_at(10, 5)),
         dict(viewing_id=2, title_id=1, seconds=1800.0, started_at=_at(10, 30)),
         dict(viewing_id=3, title_id=2, seconds=900.0, started_at=_at(11, 10))],
        # A repeat of viewing 1 within the lateness allowance, and a record
        # that moves the watermark to 12:00.
        [dict(viewing_id=1, title_id=1, seconds=3600.0, started_at=_at(10, 5)),
         dict(viewing_id=4, title_id=3, seconds=60.0, started_at=_at(18, 0))],
        # Older than the watermark: dropped.
        [dict(viewing_id=5, title_id=1, seconds=7200.0, started_at=_at(9, 0)),
         dict(viewing_id=6, title_id=3, seconds=60.0, started_at=_at(19, 0))],
    ]
    for i, rows in enumerate(batches):
        _land(spark, land, rows, f"arrival-{i}")
        # One file per micro-batch, and a stop and restart after each arrival.
        stream = viewing_stream.viewing_stream(spark, land, maxFilesPerTrigger="1", recursiveFileLookup="true")
        viewing_stream.start_hourly_hours(stream, out, ck).awaitTermination()
    got = sorted(
        (r.hour_start, r.title_id, r.viewings, round(r.hours, 6))
        for r in viewing_stream.read_hourly_hours(spark, out).collect()
    )
    assert got == [(_at(10), 1, 2, 1.5), (_at(11), 2, 1, 0.25)]


def test_hourly_hours_keep_no_viewings_in_memory(spark, tmp_path):
    base = _fresh(tmp_path)
    _land(spark, f"{base}/land", [dict(viewing_id=i, title_id=i, started_at=_at(i)) for i in range(30)], "arrival-0")
    stream = viewing_stream.viewing_stream(spark, f"{base}/land", recursiveFileLookup="true")
    query = viewing_stream.start_hourly_hours(stream, f"{base}/hourly", f"{base}/ck")
    query.awaitTermination()
    assert max(s["numRowsTotal"] for p in query.recentProgress for s in p["stateOperators"]) == 1
    # The latest start is 05:00 on the next day, so all hours up to 23:00 are closed.
    assert viewing_stream.read_hourly_hours(spark, f"{base}/hourly").count() == 23


def test_hourly_hours_take_the_watermark_from_earlier_batches(spark, tmp_path):
    base = _fresh(tmp_path)
    starts = [(1, _at(10)), (2, _at(20)), (3, _at(11)), (1, _at(10)), (4, _at(12)), (5, _at(21)), (6, _at(13))]
    for i, (viewing, at) in enumerate(starts):
        _land(spark, f"{base}/land", [dict(viewing_id=viewing, title_id=1, seconds=3600.0, started_at=at)], f"arrival-{i}")
    stream = viewing_stream.viewing_stream(spark, f"{base}/land", maxFilesPerTrigger="1", recursiveFileLookup="true")
    viewing_stream.start_hourly_hours(stream, f"{base}/hourly", f"{base}/ck").awaitTermination()
    got = sorted((r.hour_start, r.viewings, r.hours) for r in viewing_stream.read_hourly_hours(spark, f"{base}/hourly").collect())
    # 11:00 lands right after the record that moves the watermark to 14:00, 12:00 and 13:00 land later.
    assert got == [(_at(10), 1, 1.0), (_at(11), 1, 1.0)]


def test_dedup_keeps_first_delivery_across_restarts(spark, tmp_path):
    base = _fresh(tmp_path)
    land, table, ck = f"{base}/land", f"{base}/clean", f"{base}/ck"
    first = [dict(viewing_id=1, seconds=10.0, ingested_at=_at(1)),
             dict(viewing_id=2, seconds=20.0, ingested_at=_at(1)),
             dict(viewing_id=2, seconds=20.0, ingested_at=_at(1))]
    # Re-deliveries of 1 and 2 long after, plus a new viewing.
    second = [dict(viewing_id=1, seconds=99.0, ingested_at=_at(30)),
              dict(viewing_id=2, seconds=98.0, ingested_at=_at(31)),
              dict(viewing_id=3, seconds=30.0, ingested_at=_at(31))]
    for i, rows in enumerate([first, second]):
        _land(spark, land, rows, f"arrival-{i}")
        stream = viewing_stream.viewing_stream(spark, land, recursiveFileLookup="true")
        viewing_stream.start_viewing_dedup(stream, table, ck).awaitTermination()
    got = sorted((r.viewing_id, r.seconds) for r in viewing_stream.read_clean_viewings(spark, table).collect())
    assert got == [(1, 10.0), (2, 20.0), (3, 30.0)]


def test_tables_are_empty_before_the_first_batch(spark, tmp_path):
    missing = str(tmp_path / "none")
    for read in (
        viewing_stream.read_clean_viewings,
        viewing_stream.read_hours_per_title,
        viewing_stream.read_hourly_hours,
        viewing_stream.read_completion_by_genre_country,
        text_stream.read_word_count,
        store_stream.read_store_records,
    ):
        assert read(spark, missing).count() == 0


def test_records_seen_so_far_are_not_kept_in_memory(spark, tmp_path):
    base = _fresh(tmp_path)
    _land(spark, f"{base}/viewings", [dict(viewing_id=1, title_id=1, member_id=1)], "arrival-0")
    viewings = viewing_stream.viewing_stream(spark, f"{base}/viewings", recursiveFileLookup="true")
    B.store_lines(spark, ["blank"]).write.parquet(f"{base}/lines")
    lines = store_stream.store_stream(spark, f"{base}/lines")
    titles, members = B.titles(spark, [dict(title_id=1)]), B.members(spark, [dict(member_id=1)])
    queries = [
        viewing_stream.start_viewing_dedup(viewings, f"{base}/clean", f"{base}/ck-clean"),
        viewing_stream.start_hours_per_title(viewings, f"{base}/hours", f"{base}/ck-hours"),
        viewing_stream.start_completion_by_genre_country(viewings, titles, members, f"{base}/rates", f"{base}/ck-rates"),
        store_stream.start_store_records(lines, f"{base}/sales", f"{base}/ck-sales"),
    ]
    for query in queries:
        query.awaitTermination()
        assert query.lastProgress["numInputRows"] == 1
        assert not query.lastProgress["stateOperators"]


def test_a_replayed_batch_sees_only_the_viewings_of_earlier_batches(spark, tmp_path):
    seen = BatchTable(_fresh(tmp_path), "viewing_id long")
    for batch_id, ids in enumerate([[1, None], [2]]):
        seen.write(spark.createDataFrame([(i,) for i in ids], seen.schema), batch_id)
    batch = B.viewings(spark, [dict(viewing_id=i, seconds=1.0, ingested_at=_at(1)) for i in (1, 2, 2, 3)])
    batch = batch.unionByName(batch.limit(1).withColumn("viewing_id", F.lit(None).cast("long")))
    new = lambda before: sorted(
        r.viewing_id for r in viewing_stream.new_viewings(batch, ["seconds"], seen.read(spark, before=before)).collect()
    )
    assert new(1) == [2, 3]
    assert new(2) == [3]


def test_deliveries_are_dealt_out_once_to_find_the_new_ones(spark):
    batch = B.viewings(spark, [dict(viewing_id=i, ingested_at=_at(1)) for i in (1, 2)]).repartition(3)
    seen = spark.createDataFrame([(1,), (None,)], "viewing_id long")
    new = viewing_stream.new_viewings(batch, viewing_stream.VIEWING_COLUMNS, seen)
    plan = new._jdf.queryExecution().executedPlan().toString()
    # One for the deliveries and one for the ids seen before.
    assert plan.count("Exchange hashpartitioning") == 2
    assert [r.viewing_id for r in new.collect()] == [2]
