"""Token counts of documents without their token ids.

Texts are cut into pre-tokens, which merges never cross. Each distinct pre-token of
the whole corpus is encoded once. The counts of the most frequent short ones are sent
to all tasks, a table of bounded size that covers nine tenths of a text with spaces; the
others are joined to the documents' pre-token frequencies. A text without spaces, as in
Chinese or Thai, is one long pre-token.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tokens import KEPT_CHARS, part_encoder
from tessera.llm.words import record_batches, rows
from tessera.session import new_work_dir

#: Pre-tokens whose counts every task holds, and distinct ones that a task counts before it sends them on.
FREQUENT, COUNTED_AT_ONCE = 1 << 18, 1 << 19

_FREQUENCIES = pa.schema([("part", pa.string()), ("times", pa.int64())])
_SIZES = pa.schema([("part", pa.string()), ("times", pa.int64()), ("tokens", pa.int64())])
_ROWS = pa.schema([
    ("row", pa.int64()), ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("known", pa.int64()), ("part", pa.string()), ("times", pa.int64()),
])


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row: UTF-8 bytes, and the ids that the tokenizer gives for the whole text.

    Null and empty texts have none. Rows with null or repeated ids each keep their own.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "token-counts")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts = texts.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    frequencies = texts.select("text").mapInArrow(
        lambda batches: record_batches(_frequencies(batches, tokenizer), _FREQUENCIES), "part string, times long"
    )
    distinct = frequencies.groupBy("part").agg(F.sum("times").alias("times"))
    distinct.mapInArrow(
        lambda batches: record_batches(_sizes(batches, tokenizer), _SIZES), "part string, times long, tokens long"
    ).write.parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts").select("part", "tokens", "times")
    sent = spark.sparkContext.broadcast(dict(_frequent(parts).toLocalIterator()))

    # One row with the known count of each document, and one for each rarer pre-token in it.
    texts.mapInArrow(
        lambda batches: record_batches(_documents(batches, tokenizer, sent.value), _ROWS),
        "row long, doc_id long, n_bytes long, known long, part string, times long",
    ).write.parquet(f"{folder}/documents")
    counted = spark.read.parquet(f"{folder}/documents")
    rarer = (
        counted.filter("part is not null")
        .join(parts, "part")
        .select("row", *[F.lit(None).cast("long").alias(c) for c in ("doc_id", "n_bytes")], (counted["times"] * F.col("tokens")).alias("known"))
    )
    known = counted.filter("part is null").select("row", "doc_id", "n_bytes", "known")
    return (
        known.unionAll(rarer)
        .groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), F.sum("known").alias("n_tokens"))
        .drop("row")
    )


def _frequent(parts: DataFrame) -> DataFrame:
    """The most frequent pre-tokens that are short: at most FREQUENT times KEPT_CHARS characters."""
    short = parts.filter(F.length("part") <= KEPT_CHARS)
    return short.orderBy(F.desc("times"), "part").limit(FREQUENT).select("part", "tokens")


def _parts(text: str | None, tokenizer: str) -> list[str]:
    """The pre-tokens of a text without the space before them.

    The first has none and is marked by a zero. One that starts with a zero itself keeps its space.
    """
    first, others = part_encoder(tokenizer).parts(text or "")
    if text and "\0" in text:
        others = [" " + p if p[:1] == "\0" else p for p in others]
    return ["\0" + first, *others] if first else others


def _written(part: str) -> str:
    """A pre-token as it stands in the text."""
    return part[1:] if part[:1] == "\0" else part if part[:2] == " \0" else " " + part


def _frequencies(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[tuple]:
    counts: Counter[str] = Counter()
    for (text,) in rows(batches, "text"):
        parts = _parts(text, tokenizer)
        # Long ones are rarely repeated and could fill the memory.
        long = [p for p in parts if len(p) > KEPT_CHARS]
        if long:
            yield from ((p, 1) for p in long)
            parts = [p for p in parts if len(p) <= KEPT_CHARS]
        counts.update(parts)
        if len(counts) > COUNTED_AT_ONCE:
            yield from counts.items()
            counts.clear()
    yield from counts.items()


def _sizes(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[tuple]:
    encoder = part_encoder(tokenizer)
    for batch in batches:
        parts, times = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        ids = encoder.encode_parts(list(map(_written, parts)))
        yield from zip(parts, times, (len(i) // 4 for i in ids), strict=True)


def _documents(batches: Iterator[pa.RecordBatch], tokenizer: str, frequent: dict[str, int]) -> Iterator[tuple]:
    row = TaskContext.get().partitionId() << 33
    for doc_id, size, text in rows(batches, "id", "n_bytes", "text"):
        parts = _parts(text, tokenizer)
        sizes = list(map(frequent.get, parts))
        known = sum(filter(None, sizes))
        yield row, doc_id, size, known, None, None
        if None in sizes:
            rarer = Counter(p for p, size in zip(parts, sizes, strict=True) if size is None)
            for part, times in rarer.items():
                yield row, None, None, None, part, times
        row += 1
