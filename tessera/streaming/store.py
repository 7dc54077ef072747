"""Streaming ingestion of retail export files into the typed sales table and
the quarantine.

Two queries read the same landing folder, each with its own checkpoint, so a
file processed before a stop is never processed again:

* rejects are stateless and go to Spark's exactly-once Parquet file sink;
* of good records that repeat all 21 fields, each micro-batch keeps the one with
  the smallest (file, line_no) and appends it to an exactly-once ``BatchTable``.
  The current table keeps the smallest of all batches, whatever order files
  arrive in. So no record has to stay in memory between micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.schemas import STORE_LINES
from tessera.sources.store import typed_records, classify_store_lines
from tessera.streaming.sinks import BatchTable
from tessera.streaming.viewing import AVAILABLE_NOW


def store_stream(spark: SparkSession, source: str, **options: str) -> DataFrame:
    """Reader options (``maxFilesPerTrigger``, ``recursiveFileLookup``, ...) pass through."""
    return spark.readStream.schema(STORE_LINES).options(**options).parquet(source)


_FIRSTS = "fields array<string>, first struct<file: string, line_no: long>"


def start_store_rejects(
    stream: DataFrame, path: str, checkpoint: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    rejects = classify_store_lines(stream).filter(F.col("kind") == "reject")
    return (
        rejects.select("file", "line_no", "line", "reason")
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def start_store_records(
    stream: DataFrame, table: str, checkpoint: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    good = classify_store_lines(stream).filter(F.col("kind") == "good")
    sink = BatchTable(table, _FIRSTS)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        sink.write(batch.groupBy("fields").agg(F.min(F.struct("file", "line_no")).alias("first")), batch_id)

    return (
        good.select("fields", "file", "line_no")
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def read_store_records(spark: SparkSession, table: str) -> DataFrame:
    """The typed sales table: per distinct record its smallest (file, line_no)."""
    firsts = BatchTable(table, _FIRSTS).read(spark)
    kept = firsts.groupBy("fields").agg(F.min("first").alias("first")).select(
        F.col("first.file").alias("file"), F.col("first.line_no").alias("line_no"), "fields"
    )
    return typed_records(kept)


def read_store_rejects(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
