"""SimHash fingerprints of documents and the search for similar ones.

The terms of a text are the runs of up to five words that end at each word, so
that short texts have partly equal terms too. Each distinct term's hash votes for
or against each of 128 bits, with a weight that grows with the logarithm of its
count. Fingerprints of similar texts differ in few bits.

The search keeps several tables of the fingerprints. They split the bits into
blocks, and each table is keyed by some of them. Keys are also looked up with single
bits changed: two fingerprints within the radius differ by no more in the blocks of at
least one table.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.words import fold, hash_words, record_batches, rows, split_words
from tessera.session import new_work_dir

BITS = 128
TERM_WORDS = 5
#: Differing bits up to which two texts count as near copies. In texts of 200 words or more, 97 % of the copies
#: with one changed word in a hundred are within it; unrelated texts mostly differ in more than 40 bits.
NEAR_BITS = 19
_TERMS_AT_ONCE = 1 << 15

_EDITED = pa.schema([
    ("id", pa.int64()), ("n_chars", pa.int64()), ("high", pa.int64()), ("low", pa.int64()),
    ("edited_sha256", pa.string()), ("edited_high", pa.int64()), ("edited_low", pa.int64()),
    ("next_high", pa.int64()), ("next_low", pa.int64()), ("first_text", pa.string()), ("last_text", pa.string()),
])
_EDITED_DDL = (
    "id long, n_chars long, high long, low long, edited_sha256 string, edited_high long, edited_low long, "
    "next_high long, next_low long, first_text string, last_text string"
)


def simhash(text: str | None) -> tuple[int, int]:
    """The fingerprint of a text as two signed 64-bit halves; (0, 0) without words."""
    hashes = hash_words(split_words(text))
    if not len(hashes):
        return 0, 0
    # The run that ends at a word starts up to TERM_WORDS - 1 words before it.
    padded = np.concatenate([np.zeros(TERM_WORDS - 1, np.uint64), hashes])
    runs = [padded[i : i + len(hashes)] for i in range(TERM_WORDS)]
    terms, counts = np.unique(fold(np.zeros(len(hashes), np.uint64), runs), return_counts=True)
    weights = (1 + np.log2(counts)).astype(np.float32)
    halves = np.stack([terms, fold(terms, [np.uint64(1)])], axis=1)
    votes = np.zeros(BITS)
    for start in range(0, len(terms), _TERMS_AT_ONCE):
        part = slice(start, start + _TERMS_AT_ONCE)
        bits = np.unpackbits(halves[part].view(np.uint8), axis=1)
        votes += 2 * (weights[part] @ bits.astype(np.float32)) - weights[part].sum()
    high, low = np.packbits(votes > 0).view(np.int64).tolist()
    return high, low


def distance(a: tuple[str, str], b: tuple[str, str]) -> Column:
    """Differing bits of two fingerprints, each given by its two columns."""
    return sum(F.bit_count(F.col(x).bitwiseXOR(F.col(y))) for x, y in zip(a, b, strict=True))


def likeness(a: tuple[str, str], b: tuple[str, str]) -> Column:
    """Estimated cosine of the two texts' weighted terms, 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * F.lit(math.pi / BITS)))


def as_hex(high: str, low: str) -> Column:
    return F.lower(F.concat(*[F.lpad(F.hex(c), 16, "0") for c in (high, low)]))


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text, of its edited text and of the next document's text.

    The edited text has the last half of its characters (rounded down) replaced by
    the first as many of the next document in ascending id order, or by all of them
    if it is shorter; the first document follows the last. A null text counts as
    empty, rows with a null id are left out, and rows that share an id follow each
    other by text. Returns id, n_chars, edited_sha256, and the two halves of each
    fingerprint as high, low, edited_high, edited_low, next_high, next_low.

    One range-partitioned sort brings neighbours together. The last document of a
    partition waits for the first one of the next, so that one row of each partition
    is completed in a second, small step.
    """
    folder = new_work_dir(docs.sparkSession, "fingerprints")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    ordered = texts.filter("id is not null").repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(
        lambda batches: record_batches(_edit_in_order(batches), _EDITED, size=1024), _EDITED_DDL
    ).write.parquet(folder)
    found = docs.sparkSession.read.parquet(folder)
    # One row of each partition is left, with the first text of its partition.
    ends = found.filter("last_text is not null")
    in_order = Window.orderBy("id", "last_text")
    everything = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = F.coalesce(F.lead("first_text").over(in_order), F.first("first_text").over(everything))
    completed = ends.withColumn("first_text", following).mapInArrow(
        lambda batches: record_batches(_edit_pairs(batches), _EDITED, size=1024), _EDITED_DDL
    )
    return found.filter("last_text is null").unionAll(completed).drop("first_text", "last_text")


def _edit_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    first = previous = None
    for doc_id, text in rows(batches, "id", "text"):
        current = doc_id, text, simhash(text)
        if previous is None:
            first = text
        else:
            yield _edited(*previous, text, current[2])
        previous = current
    if previous is not None:
        doc_id, text, own = previous
        yield doc_id, len(text), *own, None, None, None, None, None, first, text


def _edit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for doc_id, text, following in rows(batches, "id", "last_text", "first_text"):
        yield _edited(doc_id, text, simhash(text), following, simhash(following))


def _edited(doc_id: int, text: str, own: tuple, following: str, after: tuple) -> tuple:
    half = len(text) // 2
    edited = text[: len(text) - half] + following[:half]
    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return doc_id, len(text), *own, digest, *simhash(edited), *after, None, None


def blocks(radius: int, intact: int = 1, flips: int = 0) -> list[range]:
    """The bits in blocks, so many that ``radius`` differing bits leave ``intact`` blocks
    with at most ``flips`` of them each."""
    count = radius // (flips + 1) + intact
    return [range(BITS * i // count, BITS * (i + 1) // count) for i in range(count)]


def _halves(bits: int) -> tuple[int, int]:
    """128 bits as two signed halves."""
    return tuple(half - (half >> 63 << 64) for half in (bits >> 64, bits & (1 << 64) - 1))


def _with_keys(prints: DataFrame, keys: list[tuple[int, int, int]]) -> DataFrame:
    """Each row once for each (table, key bits, changed bits), with its table and key."""
    listed = ", ".join(f"struct({', '.join(f'{n}L' for n in (t, *_halves(m), *_halves(c)))})" for t, m, c in keys)
    table, mask_high, mask_low, changed_high, changed_low = (F.col(f"by.col{i}") for i in range(1, 6))
    key = F.xxhash64(
        table,
        F.col("high").bitwiseAND(mask_high).bitwiseXOR(changed_high),
        F.col("low").bitwiseAND(mask_low).bitwiseXOR(changed_low),
    )
    return prints.withColumn("by", F.explode(F.expr(f"array({listed})"))).withColumns({"table": table, "key": key}).drop("by")


def similar_fingerprints(
    queries: DataFrame, all_rows: DataFrame, radius: int = NEAR_BITS, intact: int = 1, flips: int = 1
) -> DataFrame:
    """For each distinct fingerprint (high, low) of ``queries``, how many rows of
    ``all_rows`` lie within ``radius`` bits, equal ones included: (high, low, n_near).

    The result does not depend on ``intact`` and ``flips``. More of either make longer
    keys, which leave fewer fingerprints to compare, but more rows: of both sides for
    ``intact``, of ``queries`` alone for ``flips``.

    Equal fingerprints are counted first, so copies cost one row. Rows with a null
    half are ignored. A query without any similar row is not returned.
    """
    parts = blocks(radius, intact, flips)
    masks = [sum(1 << bit for bit in part) for part in parts]
    changes = [[sum(1 << b for b in bits) for n in range(flips + 1) for bits in combinations(part, n)] for part in parts]
    # A table is named by the set of its blocks.
    tables = [(sum(1 << b for b in t), sum(masks[b] for b in t), t) for t in combinations(range(len(parts)), intact)]
    stored = [(name, mask, 0) for name, mask, _ in tables]
    looked_up = [(name, mask, sum(c)) for name, mask, t in tables for c in product(*[changes[b] for b in t])]

    counted = all_rows.groupBy("high", "low").agg(F.count("*").alias("copies"))
    counted = _with_keys(counted, stored).drop("table").withColumnsRenamed({"high": "near_high", "low": "near_low"})
    asked = _with_keys(queries.select("high", "low").distinct(), looked_up).withColumnRenamed("key", "asked_key")

    near = distance(("high", "low"), ("near_high", "near_low")) <= radius
    # Several tables may hold a pair. It counts in the one without similar blocks above its own.
    similar = sum(F.when(_differing(mask) <= flips, 1 << b).otherwise(0).cast("long") for b, mask in enumerate(masks))
    once = similar - F.col("table") < F.col("table").bitwiseAND(-F.col("table"))
    # Spark judges the size of either side by its fingerprints, not by the many keys of each. So it would
    # send all keys through the driver; merging sorted keys needs little memory anywhere.
    pairs = asked.join(counted.hint("merge"), (F.col("asked_key") == F.col("key")) & near & once)
    return pairs.groupBy("high", "low").agg(F.sum("copies").alias("n_near"))


def _differing(mask: int) -> Column:
    """Differing bits of a pair of fingerprints under a mask."""
    halves = zip(("high", "low"), _halves(mask), strict=True)
    return sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"near_{c}")).bitwiseAND(F.lit(half))) for c, half in halves if half)
