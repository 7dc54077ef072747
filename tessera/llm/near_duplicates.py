"""Near-duplicate documents by one-permutation MinHash.

1. Every text becomes its set of word shingles. Texts with equal sets are one
   class, kept by its smallest document id; only classes go on.
2. One hash pass fills the bins of a signature with the smallest hash each. An
   empty bin copies a filled one, picked by a fixed random order of bins, so that
   small sets keep unbiased signatures. Signatures are cut into bands, and each
   band is a bucket key.
3. A bucket links its members to its smallest one only: as many candidate edges
   as members, however large the bucket. Two similar sets share a bucket, so both
   reach its centre and fall into one connected candidate cluster.
4. Clusters are compared on full shingle sets. A cluster is cut into blocks of
   bounded size and each pair of blocks is one piece of work, so that neither a
   task nor a shuffle meets a whole hot cluster. Exact links between different
   sets give the final components.

With 32 bands of 8 bins, two sets at a similarity of 0.85 miss every bucket
with a probability of 4e-5, and of 2e-6 at 0.9.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.graph import connected_components
from tessera.llm.words import fold, record_batches, rows, shingle_set
from tessera.session import new_work_dir

BANDS, ROWS_PER_BAND = 32, 8
# Shingles of one block of a cluster: what a task holds in memory, twice at most.
BLOCK_SHINGLES = 2_000_000

_SKETCH = pa.schema([
    ("id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()), ("bands", pa.list_(pa.int64())),
])
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
    bands: int = BANDS,
    rows_per_band: int = ROWS_PER_BAND,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """(id, n_shingles, component_id, kept) for each row with a non-null id.

    Documents are linked when 100 * shared shingles >= ``percent`` * all shingles
    of the two. ``component_id`` is the smallest id that links reach and ``kept``
    marks the document that has it. Null texts and texts without words have no
    shingles and are linked with nothing. A text of fewer words than a shingle is
    one shingle. Rows that repeat an id stay, each with its own text's size and
    the id's component. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    folder = new_work_dir(spark, "near-duplicates")
    sketches = texts.mapInArrow(
        lambda batches: record_batches(_sketches(batches, shingle_words, bands, rows_per_band), _SKETCH),
        "id long, n_shingles long, set_key binary, bands array<long>",
    )
    sketches.write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")

    filled = sketches.filter("n_shingles > 0")
    firsts = filled.groupBy("set_key").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    same = (
        filled.select("id", "set_key")
        .join(firsts.filter("copies > 1"), "set_key")
        .select(F.col("id").alias("a"), F.col("first").alias("b"))
    )
    classes = filled.join(
        firsts.select("set_key", F.col("first").alias("id")), ["set_key", "id"], "left_semi"
    )
    clusters = connected_components(_star_edges(classes))
    links = _verified_links(texts, classes.select("id", "n_shingles"), clusters, shingle_words, percent, block_shingles)
    components = connected_components(same.unionAll(links))
    component = F.coalesce("component", "id")
    return sketches.join(components.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )


def _star_edges(classes: DataFrame) -> DataFrame:
    """An edge from each member of a bucket to the bucket's smallest id."""
    members = classes.select("id", F.explode("bands").alias("bucket"))
    centres = members.groupBy("bucket").agg(F.min("id").alias("centre"), F.count("*").alias("n")).filter("n > 1")
    return members.join(centres, "bucket").filter("id <> centre").select(F.col("id").alias("a"), F.col("centre").alias("b"))


def _verified_links(
    texts: DataFrame, sizes: DataFrame, clusters: DataFrame, shingle_words: int, percent: int, block_shingles: int
) -> DataFrame:
    """Links (a, b) that join up exactly the similar texts of each candidate cluster."""
    members = clusters.select(F.col("component").alias("cluster"), F.col("node").alias("id"))
    members = members.unionAll(members.select("cluster", F.col("cluster").alias("id")).distinct()).join(sizes, "id")
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    members = members.join(blocks, "cluster").select(
        "id", "cluster", "blocks", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block")
    )
    # Every pair of blocks, a block with itself included, meets once.
    paired = (
        texts.join(members, "id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "id", "text")
    )
    work = ["cluster", "low", "high"]
    return (
        paired.repartition(*work)
        .sortWithinPartitions(*work)
        .mapInArrow(
            lambda batches: record_batches(_compare(batches, shingle_words, percent), _LINKS), "a long, b long"
        )
    )


def _sketches(batches: Iterator[pa.RecordBatch], shingle_words: int, bands: int, rows_per_band: int) -> Iterator[tuple]:
    bins = bands * rows_per_band
    # For each bin the order in which it looks for a filled one.
    order = np.random.default_rng(5).permuted(np.tile(np.arange(bins, dtype=np.int32), (bins, 1)), axis=1)
    edges = np.array([-(-(b << 64) // bins) for b in range(bins)], np.uint64)
    for doc_id, text in rows(batches, "id", "text"):
        shingles = shingle_set(text, shingle_words)
        keys = _band_keys(shingles, edges, order, bands) if len(shingles) else []
        yield doc_id, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), keys


def _band_keys(shingles: np.ndarray, edges: np.ndarray, order: np.ndarray, bands: int) -> np.ndarray:
    """Bucket keys of a sorted, non-empty shingle set."""
    first = np.searchsorted(shingles, edges)
    filled = np.diff(first, append=len(shingles)) > 0
    signature = shingles[np.minimum(first, len(shingles) - 1)]
    if not filled.all():
        empty, full = np.flatnonzero(~filled), np.flatnonzero(filled)
        signature[empty] = signature[full[order[np.ix_(empty, full)].argmin(axis=1)]]
    return fold(np.arange(bands, dtype=np.uint64), signature.reshape(bands, -1).T).view(np.int64)


def _compare(batches: Iterator[pa.RecordBatch], shingle_words: int, percent: int) -> Iterator[tuple]:
    for _, group in groupby(rows(batches, "cluster", "low", "high", "id", "text"), key=lambda r: r[:3]):
        ids, sets = [], []
        for *_, doc_id, text in group:
            ids.append(doc_id)
            sets.append(shingle_set(text, shingle_words))
        labels = linked_groups(sets, percent)
        firsts: dict[int, int] = {}
        for doc_id, label in zip(ids, labels.tolist(), strict=True):
            if label in firsts:
                yield doc_id, firsts[label]
            else:
                firsts[label] = doc_id


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A label for each set, equal where links of similar sets join them up.

    Shared elements are counted on packed bits for elements that many sets hold
    and through the lists of holders for the others, which keeps both small.
    """
    n = len(sets)
    labels = np.arange(n)
    sizes = np.array([len(s) for s in sets])
    holder = np.repeat(labels, sizes)
    _, element, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = held >= max(2, n // 16)
    at = common[element]
    bits = np.zeros((n, -(-max(1, common.sum()) // 64) * 64), bool)
    bits[holder[at], (np.cumsum(common) - 1)[element[at]]] = True
    packed = np.packbits(bits, axis=1).view(np.uint64)
    rare = np.flatnonzero(~at & (held[element] > 1))
    holders = holder[rare[np.argsort(element[rare], kind="stable")]]
    held = np.where(common | (held < 2), 0, held)
    start = np.cumsum(held) - held
    own = np.split(element[rare], np.searchsorted(holder[rare], np.arange(1, n)))
    for i in range(n - 1):
        others = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
        if not len(others):
            continue
        shared = np.bitwise_count(packed[others] & packed[i]).sum(axis=1, dtype=np.int64)
        if len(own[i]):
            lengths = held[own[i]]
            places = np.repeat(start[own[i]] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            shared += np.bincount(holders[places], minlength=n)[others]
        union = sizes[i] + sizes[others] - shared
        linked = others[(100 * shared >= percent * union) & (shared > 0)]
        if len(linked):
            labels[np.isin(labels, labels[linked])] = labels[i]
    return labels
