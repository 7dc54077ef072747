"""Streaming filtered word count over corpus lines landing as files.

Word counts live in the state store (a streaming aggregation in update mode).
Each micro-batch records the new count of every word it touched in an
exactly-once ``BatchTable``; the current table is, per word, the count from
its latest batch, filtered by the minimum count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.text import cleaned_words
from tessera.schemas import TEXT_LINES
from tessera.streaming.sinks import BatchTable
from tessera.streaming.viewing import AVAILABLE_NOW

# What a micro-batch stores.
_COUNTS = "word string, count long"


def text_stream(spark: SparkSession, source: str, **options: str) -> DataFrame:
    """Reader options (``maxFilesPerTrigger``, ``recursiveFileLookup``, ...) pass through."""
    return spark.readStream.schema(TEXT_LINES).options(**options).parquet(source)


def start_word_count(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    col: str = "value",
    min_length: int = 5,
    trigger: dict = AVAILABLE_NOW,
) -> StreamingQuery:
    """Keep cleaned word counts (words of at least ``min_length`` letters)."""
    counts = cleaned_words(stream, col, min_length).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    sink = BatchTable(table, _COUNTS)
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(sink.write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def read_word_count(spark: SparkSession, table: str, min_count: int = 10) -> DataFrame:
    """The current counts: per word the latest recorded one, at least ``min_count``."""
    updates = BatchTable(table, _COUNTS).read(spark)
    latest = updates.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))
    return latest.filter(F.col("count") >= min_count)
