"""Streaming viewing jobs: a deduplicated fact table, hours per title, completion
rates and hours per title and clock hour, kept current as delivery files land.

All share one step. Of each micro-batch, the earliest delivery of a viewing
(smallest ``ingested_at``) is new if no earlier micro-batch held the viewing, and only
new viewings flow on. The viewings seen so far are a table inside the checkpoint
folder, to which each micro-batch adds its new ones. So they take disk, not memory,
however many there are. The result does not depend on batching, on repeats landing in
the same micro-batch, or on restarts, and late deliveries are never dropped (every
viewing id is kept). A micro-batch reads all ids seen so far: prefer few large ones.
Only the hourly job has a watermark: it drops late deliveries, and reads no older ids.

Downstream results are kept as per-batch deltas in an exactly-once
``BatchTable`` and summed when read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.common import finite_or_null, members_with_country, titles_with_genre
from tessera.schemas import VIEWING_FACT
from tessera.streaming.sinks import BatchTable


def _schema(columns: Sequence[str]) -> str:
    return ", ".join(f"{c} {VIEWING_FACT[c].dataType.simpleString()}" for c in columns)


# What the jobs store of each micro-batch.
_CLEAN = _schema(VIEWING_FACT.fieldNames())
_HOURS = "title_id long, viewings long, seconds double"
_COMPLETIONS = "genre string, country string, completed long, total long"
_HOURLY = "hour_start timestamp_ntz, title_id long, viewings long, seconds double"
_CLOSINGS = "closed_until timestamp_ntz, latest_start timestamp_ntz"

# Where the watermark of a stream begins.
_NEVER = "1970-01-01 00:00:00"

VIEWING_COLUMNS = [c for c in VIEWING_FACT.fieldNames() if c != "viewing_id"]


def viewing_stream(spark: SparkSession, source: str, **options: str) -> DataFrame:
    """Delivery files (Parquet) landing in ``source``, read with the fact schema.

    Reader options (``maxFilesPerTrigger``, ``recursiveFileLookup``, ...) pass through.
    """
    return spark.readStream.schema(VIEWING_FACT).options(**options).parquet(source)


def new_viewings(batch: DataFrame, columns: Sequence[str], seen: DataFrame) -> DataFrame:
    """``columns`` of the earliest delivery of each viewing in ``batch`` that is not in ``seen``.

    Deliveries are dealt out and sorted by viewing once, and merged with ``seen`` in that
    order: ``seen`` may be far larger than its files. Viewings without an id count as one.
    """
    keys = ["_id", "_no_id"]
    keyed = lambda df: df.withColumns({"_id": F.coalesce("viewing_id", F.lit(0)), "_no_id": F.isnull("viewing_id")})
    in_order = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("ingested_at"))
    first = keyed(batch).withColumn("_delivery", F.row_number().over(in_order)).filter("_delivery = 1")
    known = keyed(seen.select("viewing_id")).select(*keys)
    return first.join(known.hint("merge"), keys, "left_anti").select("viewing_id", *columns)


def _start(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict,
    output_mode: str = "append",
) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def _start_totals(
    stream: DataFrame,
    columns: Sequence[str],
    totals: Callable[[DataFrame], DataFrame],
    sink: BatchTable,
    checkpoint: str,
    trigger: dict,
) -> StreamingQuery:
    """Write the ``totals`` of each micro-batch's new viewings, of which ``columns`` are kept."""
    seen = BatchTable(f"{checkpoint}/seen", _schema(["viewing_id", *columns]))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = seen.write(new_viewings(batch, columns, seen.read(spark, before=batch_id)), batch_id)
        sink.write(totals(spark.read.schema(seen.schema).parquet(path)), batch_id)

    return _start(stream.select("viewing_id", "ingested_at", *columns), on_batch, checkpoint, trigger)


AVAILABLE_NOW = {"availableNow": True}


def start_viewing_dedup(
    stream: DataFrame, table: str, checkpoint: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each viewing once, with the values of its first delivery."""
    clean = BatchTable(table, _CLEAN)
    seen = BatchTable(f"{checkpoint}/seen", _schema(["viewing_id"]))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = clean.write(new_viewings(batch, VIEWING_COLUMNS, seen.read(spark, before=batch_id)), batch_id)
        seen.write(spark.read.schema(seen.schema).parquet(path), batch_id)

    return _start(stream, on_batch, checkpoint, trigger)


def read_clean_viewings(spark: SparkSession, table: str) -> DataFrame:
    return BatchTable(table, _CLEAN).read(spark).drop("batch_id").select(*VIEWING_FACT.fieldNames())


def start_hours_per_title(
    stream: DataFrame, table: str, checkpoint: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Keep per-title viewing counts and hours, counting each viewing once."""

    def totals(fresh: DataFrame) -> DataFrame:
        return fresh.filter(F.col("title_id").isNotNull()).groupBy("title_id").agg(
            F.count(F.lit(1)).alias("viewings"),
            F.sum(finite_or_null(F.col("seconds"))).alias("seconds"),
        )

    return _start_totals(stream, ["title_id", "seconds"], totals, BatchTable(table, _HOURS), checkpoint, trigger)


def read_hours_per_title(spark: SparkSession, table: str) -> DataFrame:
    deltas = BatchTable(table, _HOURS).read(spark)
    return deltas.groupBy("title_id").agg(
        F.sum("viewings").alias("viewings"), (F.sum("seconds") / 3600.0).alias("hours")
    )


def start_completion_by_genre_country(
    stream: DataFrame,
    title_dim: DataFrame,
    member_dim: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
) -> StreamingQuery:
    """Keep completed and total viewings per (genre, country) against the
    current title and member tables, read once and held fixed for the run."""
    genres = titles_with_genre(title_dim).persist()
    countries = members_with_country(member_dim).persist()

    def totals(fresh: DataFrame) -> DataFrame:
        matched = fresh.join(genres, "title_id").join(countries, "member_id")
        return matched.groupBy("genre", "country").agg(
            F.count_if(F.col("completed") == 1).alias("completed"),
            F.count(F.lit(1)).alias("total"),
        )

    columns = ["member_id", "title_id", "completed"]
    return _start_totals(stream, columns, totals, BatchTable(table, _COMPLETIONS), checkpoint, trigger)


def read_completion_by_genre_country(spark: SparkSession, table: str) -> DataFrame:
    deltas = BatchTable(table, _COMPLETIONS).read(spark)
    g = deltas.groupBy("genre", "country").agg(
        F.sum("completed").alias("completed"), F.sum("total").alias("total")
    )
    return g.select(
        "genre", "country", "completed", "total", (F.col("completed") * 100.0 / F.col("total")).alias("rate")
    )


def start_hourly_hours(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    lateness: str = "6 hours",
    trigger: dict = AVAILABLE_NOW,
) -> StreamingQuery:
    """Hours per title per event-time hour of ``started_at``.

    An hour is closed, and can be read from then on, when the watermark (latest start
    seen minus ``lateness``) passes its end; records older than the watermark are
    dropped, and repeats within the lateness allowance count once. As usual, a
    micro-batch takes the watermark from those before it, and what it closes is closed
    for the next one. Viewings and the hours of each micro-batch are kept on disk: in
    memory they would take as much as a whole micro-batch.
    """
    columns = ["title_id", "seconds", "started_at"]
    seen = BatchTable(f"{checkpoint}/seen", _schema(["viewing_id", *columns]))
    hourly, closings = BatchTable(table, _HOURLY), BatchTable(f"{table}/closings", _CLOSINGS)
    allowance = F.expr(f"interval {lateness}")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = closings.read_latest(spark, before=batch_id).select(
            F.col("closed_until").cast("string"), F.col("latest_start").cast("string")
        ).first()
        closed, latest = (F.lit(at).cast("timestamp_ntz") for at in before or (_NEVER, None))
        known = seen.read(spark, before=batch_id).filter(F.col("started_at") > closed - allowance)
        path = seen.write(new_viewings(batch.filter(F.col("started_at") > closed), columns, known), batch_id)
        fresh = spark.read.schema(seen.schema).parquet(path)
        totals = fresh.groupBy(F.window("started_at", "1 hour")["start"].alias("hour_start"), "title_id").agg(
            F.count(F.lit(1)).alias("viewings"), F.sum(finite_or_null(F.col("seconds"))).alias("seconds")
        )
        hourly.write(totals, batch_id)
        now = fresh.agg(
            F.greatest(closed, latest - allowance).alias("closed_until"),
            F.greatest(F.max("started_at"), latest).alias("latest_start"),
        )
        closings.write(now, batch_id)

    # Spark runs a last micro-batch, without records, to close hours if the watermark has moved and the
    # stream has state. The latest start is such state, of one row; the viewings need none.
    timed = stream.select(F.col("started_at").cast("timestamp").alias("event_time")).withWatermark("event_time", lateness)
    latest_start = timed.agg(F.max("event_time")).select()
    viewings = stream.select("viewing_id", "ingested_at", *columns)
    both = viewings.unionByName(latest_start, allowMissingColumns=True)
    return _start(both, on_batch, checkpoint, trigger, "update")


def read_hourly_hours(spark: SparkSession, table: str) -> DataFrame:
    """The closed hours."""
    closed = BatchTable(f"{table}/closings", _CLOSINGS).read(spark).agg(F.max("closed_until").alias("closed_until"))
    hour_end = F.col("hour_start") + F.expr("interval 1 hour")
    hours = BatchTable(table, _HOURLY).read(spark).withColumn("hour_end", hour_end)
    return hours.join(F.broadcast(closed), F.col("hour_end") <= F.col("closed_until")).groupBy(
        "hour_start", "hour_end", "title_id"
    ).agg(F.sum("viewings").alias("viewings"), (F.sum("seconds") / 3600.0).alias("hours"))
