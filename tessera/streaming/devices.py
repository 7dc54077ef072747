"""Members who watch on two devices at the same time, found as deliveries land.

Each micro-batch is compared with the viewings that can still matter: those that a
viewing delivered later may overlap, or whose delivery may be repeated. They form a
small table beside the checkpoint, written anew per micro-batch without the viewings
whose time has passed. A replayed micro-batch reads the table of the one before, so a
stop at any point neither loses nor repeats a pair.

Deliveries must land in the order of ``ingested_at``, and repeats of a viewing must have
its ``started_at``. Within a micro-batch any order will do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.versions import first_deliveries
from tessera.plans.common import finite
from tessera.sources.sinks import remove_own_folder
from tessera.streaming.sinks import BatchTable
from tessera.streaming.viewing import AVAILABLE_NOW

# A viewing takes part if it was delivered within this time of its start.
LATEST = "interval 14 days"
LONGEST_SECONDS = 86_400

_PAIRS = (
    "member_id long, viewing_a long, viewing_b long, device_a long, device_b long, "
    "both_from timestamp_ntz, both_until timestamp_ntz"
)
_RECENT = "viewing_id long, member_id long, device_id long, started_at timestamp_ntz, ended_at timestamp_ntz"


def running_times(deliveries: DataFrame) -> DataFrame:
    """Each viewing once, by its earliest delivery; ``ended_at`` is null if it can't be part of a pair."""
    first = first_deliveries(
        deliveries, ["viewing_id", "member_id", "device_id", "seconds", "started_at", "ingested_at"]
    )
    runs = finite(F.col("seconds")) & F.col("seconds").between(1, LONGEST_SECONDS)
    in_time = F.expr(f"ingested_at between started_at and started_at + {LATEST}")
    whole = F.when(runs, F.floor("seconds"))
    ended = F.col("started_at") + F.make_dt_interval(secs=whole)
    known = F.col("member_id").isNotNull() & F.col("device_id").isNotNull()
    return first.select(
        "viewing_id", "member_id", "device_id", "started_at", F.when(runs & in_time & known, ended).alias("ended_at")
    )


def overlaps(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Pairs of a viewing of ``earlier`` and one of ``later`` that starts while it runs, on another device.

    They meet by member and hour: the earlier viewing in each hour that it touches, the
    later one in that of its start. So even a member with very many viewings is spread
    over hours, and only viewings close in time are compared. Both sides are merged in
    order: neither is small enough to be sent to every task.
    """
    hour = lambda at: F.unix_date(F.to_date(at)) * 24 + F.hour(at)
    hours = F.sequence(hour("started_at"), hour("ended_at"))
    x = earlier.filter("ended_at is not null").withColumn("hour", F.explode(hours)).alias("x")
    y = later.filter("ended_at is not null").withColumn("hour", hour("started_at")).alias("y")
    met = x.join(y.hint("merge"), (F.col("x.member_id") == F.col("y.member_id")) & (F.col("x.hour") == F.col("y.hour"))).filter(
        "x.device_id <> y.device_id and y.started_at < x.ended_at"
        " and (x.started_at, x.viewing_id) < (y.started_at, y.viewing_id)"
    )
    in_order = F.col("x.viewing_id") < F.col("y.viewing_id")
    pick = lambda column, a, b: F.when(in_order, F.col(f"{a}.{column}")).otherwise(F.col(f"{b}.{column}"))
    return met.select(
        "x.member_id",
        pick("viewing_id", "x", "y").alias("viewing_a"),
        pick("viewing_id", "y", "x").alias("viewing_b"),
        pick("device_id", "x", "y").alias("device_a"),
        pick("device_id", "y", "x").alias("device_b"),
        F.col("y.started_at").alias("both_from"),
        F.least("x.ended_at", "y.ended_at").alias("both_until"),
    )


def start_parallel_devices(
    stream: DataFrame, table: str, checkpoint: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each pair of viewings of one member that run at once on two devices."""
    pairs, recent = BatchTable(table, _PAIRS), BatchTable(f"{checkpoint}/recent", _RECENT)
    written: dict[int, str] = {}

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = recent.read_latest(spark, before=batch_id)
        fresh = running_times(batch).join(before.hint("merge"), "viewing_id", "left_anti").persist()
        try:
            found = overlaps(fresh, fresh).unionAll(overlaps(fresh, before)).unionAll(overlaps(before, fresh))
            pairs.write(found, batch_id)
            now = batch.agg(F.max("ingested_at")).first()[0]
            matters = F.expr(f"coalesce(ended_at, started_at) + {LATEST}") >= F.lit(now)
            kept = before.unionByName(fresh)
            written[batch_id] = recent.write(kept.filter(matters) if now else kept, batch_id)
        finally:
            fresh.unpersist()
        # The batch before is complete, so the table that it read is never needed again.
        if batch_id - 2 in written:
            remove_own_folder(spark, written.pop(batch_id - 2))

    return (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def read_parallel_devices(spark: SparkSession, table: str) -> DataFrame:
    return BatchTable(table, _PAIRS).read(spark).drop("batch_id")
