"""Jaccard similarity join of word n-gram sets by PartEnum signatures.

Two linked sets differ in few elements, at most a fixed share of the smaller
one's size. The hashed domain of elements is cut into partitions and each of
these into parts; every subset of the parts that leaves some of them out is one
signature, a hash of the set's elements in it. If all the differences that fall
into a partition lie in parts that a subset leaves out, both sets have the same
signature.

* Sets are dealt into bands of size, so narrow that linked sets lie in the same
  or in neighbouring bands. A set has signatures by the layouts of its own band
  and of the band below.
* Small sets have one partition and so many parts that one subset is always free
  of differences. For larger sets ``layout`` picks the numbers. Differences fall
  into partitions at random there, as elements are placed by their hash, so a
  pair's chance to share no signature is known; it stays below ``MISS`` for the
  least similar pairs that are linked, and far below for others.

Equal sets are one class, and one of them has signatures. Sets that share a
signature are compared in full, but a bucket of n sets doesn't start with n^2
pairs: each of its members meets one other, the one that it shares most
signatures with, and links join members up. Of the buckets whose members are
still apart afterwards, small ones are paired, which makes a few rows for each
member. Large ones hold families of texts with much in common. Their pairs never
become rows: families are compared on packed bits inside tasks, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import comb, exp

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.graph import connected_components
from tessera.llm.near_duplicates import BLOCK_SHINGLES, _verified_links
from tessera.llm.words import mix, record_batches, rows, shingle_set
from tessera.session import new_work_dir

# The chance that a pair at the limit of similarity shares no signature.
MISS = 1e-7
# Signatures of a set by one layout.
MOST_SIGNATURES = 128
# Signatures of fewer elements are left out for large sets: common phrases share them.
LEAST_ELEMENTS = 3
# Rounds in which members of a bucket meet one other each, before the rest are paired.
MEETINGS = 2
# Members of the largest buckets that are paired as rows.
SMALL_BUCKET = 8

_SIGNED = pa.schema([("key", pa.int64()), ("id", pa.int64()), ("n", pa.int32()), ("set_key", pa.int64())])
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """(id, n_shingles, component_id) for each row with a non-null id.

    Two documents are linked when 100 * shared shingles >= ``percent`` * all shingles
    of the two; ``component_id`` is the smallest id that links reach. Null texts and
    texts without words have no shingles and no links. A text of fewer words than a
    shingle is one shingle. Rows that repeat an id stay, each with its own text's size
    and the id's component. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "similar-documents")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    signed = texts.mapInArrow(
        lambda batches: record_batches(_signatures(batches, shingle_words, percent), _SIGNED, size=1 << 16),
        "key long, id long, n int, set_key long",
    )
    bucket = Window.partitionBy("key")
    signed = signed.withColumns({"low": F.min("id").over(bucket), "high": F.max("id").over(bucket)})
    signed = _saved(signed.filter("set_key is not null or low < high").drop("low", "high"), f"{folder}/signed")

    sizes = signed.filter("set_key is not null").select("id", "n", "set_key")
    members = signed.filter("set_key is null").drop("set_key")
    firsts = sizes.filter("n > 0").groupBy("set_key", "n").agg(F.min("id").alias("b"), F.count("*").alias("copies"))
    links = sizes.join(firsts.filter("copies > 1"), ["set_key", "n"]).select(F.col("id").alias("a"), "b").filter("a <> b")
    texts = _saved(texts.join(members.select("id").distinct(), "id", "left_semi"), f"{folder}/texts")

    for meeting in range(MEETINGS + 1):
        components = connected_components(links)
        members = _saved(_apart(members, components), f"{folder}/apart-{meeting}")
        if meeting < MEETINGS:
            found = _linked(texts, _meetings(members, percent), shingle_words, percent)
        else:
            found = _linked(texts, _pairs(members.filter(f"held <= {SMALL_BUCKET}"), percent), shingle_words, percent)
            large = members.filter(f"held > {SMALL_BUCKET}")
            families = connected_components(large.select(F.col("id").alias("a"), F.col("low.id").alias("b")))
            of_size = large.select("id", F.col("n").alias("n_shingles")).distinct()
            found = found.unionAll(_verified_links(texts, of_size, families, shingle_words, percent, BLOCK_SHINGLES))
        found = _saved(found, f"{folder}/links-{meeting}")
        links = components.select(F.col("node").alias("a"), F.col("component").alias("b")).unionAll(found)
        members = members.select("key", "id", "n")
    return sizes.join(connected_components(links).withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def _saved(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _apart(members: DataFrame, components: DataFrame) -> DataFrame:
    """Members of the buckets that hold sets of different components, with the bucket's
    size, its first member of the smallest component and its last of the largest."""
    labelled = members.join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "key", "id", "n", F.coalesce("component", "id").alias("component")
    )
    member = F.struct("component", "id", "n")
    ends = labelled.groupBy("key").agg(F.min(member).alias("low"), F.max(member).alias("high"), F.count("*").alias("held"))
    return labelled.join(ends.filter("low.component < high.component"), "key")


def _close(n: str, m: str, percent: int):
    """Whether sets of these sizes can be linked."""
    return 100 * F.least(n, m) >= percent * F.greatest(n, m)


def _meetings(members: DataFrame, percent: int) -> DataFrame:
    """For each set one of another component, out of those that it shares most signatures with."""
    other = F.when(F.col("component") == F.col("low.component"), F.col("high")).otherwise(F.col("low"))
    met = members.withColumn("other", other).filter(_close("n", "other.n", percent))
    shared = met.groupBy("id", "other.id").agg(F.count("*").alias("shared")).toDF("a", "b", "shared")
    return shared.groupBy("a").agg(F.max_by("b", F.struct("shared", "b")).alias("b"))


def _pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of a bucket's sets that are still in different components.

    Linked sets with layouts that rely on chance share many signatures: pairs that
    met by one only are left out.
    """
    one = members.select("key", F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("component").alias("of_a"))
    other = members.select("key", F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("component").alias("of_b"))
    met = one.join(other, "key").filter(F.expr("of_a < of_b") & _close("n_a", "n_b", percent))
    shared = met.groupBy("a", "b").agg(F.count("*").alias("shared"), F.min("n_a").alias("n"))
    return shared.filter((F.col("shared") > 1) | (F.col("n") <= _certain(percent))).select("a", "b")


def _linked(texts: DataFrame, pairs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.mapInArrow(
        lambda batches: record_batches(_compare(batches, shingle_words, percent), _LINKS), "a long, b long"
    )


def _compare(batches: Iterator[pa.RecordBatch], shingle_words: int, percent: int) -> Iterator[tuple]:
    for a, text_a, b, text_b in rows(batches, "a", "text_a", "b", "text_b"):
        one, other = shingle_set(text_a, shingle_words), shingle_set(text_b, shingle_words)
        shared = len(np.intersect1d(one, other, assume_unique=True))
        if 100 * shared >= percent * (len(one) + len(other) - shared) > 0:
            yield a, b


def _signatures(batches: Iterator[pa.RecordBatch], shingle_words: int, percent: int) -> Iterator[tuple]:
    """(key, id, size, null) for each signature, and (hash of the id, id, size, hash of the set) for each row."""
    seen: set[int] = set()
    for doc_id, text in rows(batches, "id", "text"):
        elements = shingle_set(text, shingle_words)
        set_key = xxhash.xxh3_64_intdigest(elements.tobytes()) - (1 << 63)
        yield xxhash.xxh3_64_intdigest(str(doc_id)) - (1 << 63), doc_id, len(elements), set_key
        if len(elements) and set_key not in seen:
            seen.add(set_key)
            for key in signature_keys(elements, percent).tolist():
                yield key, doc_id, len(elements), None


def signature_keys(elements: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a sorted, non-empty set by the layouts of its own size band and the one below."""
    band, low, high = 0, 1, 100 // percent
    while len(elements) > high:
        band, low, high = band + 1, high + 1, 100 * (high + 1) // percent
    spread = mix(elements)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread, dtype=np.uint64)])
    found = []
    for of in range(max(band - 1, 0), band + 1):
        edges, chosen, least = _cuts(of, percent)
        at = np.searchsorted(elements, edges)
        at[-1] = len(elements) if edges[-1] == _END else at[-1]
        parts = np.diff(sums[at]).reshape(-1, chosen.shape[1])
        held = np.diff(at).reshape(-1, chosen.shape[1])
        keys = parts @ chosen.T.astype(np.uint64)
        place = np.arange(keys.size, dtype=np.uint64).reshape(keys.shape) + np.uint64(of << 32)
        found.append(mix(keys ^ mix(place))[held @ chosen.T >= least])
    return np.concatenate(found).view(np.int64)


_END = np.uint64((1 << 64) - 1)


@cache
def _certain(percent: int) -> int:
    """The largest size up to which, and one band further, linked sets are sure to share a signature."""
    low = 1
    while layout(low, 100 * low // percent, percent)[0] == 1:
        low = 100 * low // percent + 1
    return 100 * low // percent


@cache
def _cuts(band: int, percent: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Edges of all parts in the domain of hashes, the parts that each signature of a
    partition holds, and the fewest elements that make a signature."""
    low = 1
    for _ in range(band):
        low = 100 * low // percent + 1
    partitions, parts, left_out, share, least = layout(low, 100 * low // percent, percent)
    n = partitions * parts
    edges = np.array([min(int(share * i / n * (1 << 64)), (1 << 64) - 1) for i in range(n + 1)], np.uint64)
    held = combinations(range(parts), parts - left_out)
    return edges, np.array([[i in h for i in range(parts)] for h in map(set, held)], np.int64), least


@cache
def layout(low: int, high: int, percent: int) -> tuple[int, int, int, float, int]:
    """Partitions, parts of each, parts that a signature leaves out, the share of the
    domain that they cover and the fewest elements of a signature, for pairs whose
    smaller set has ``low`` to ``high`` elements.

    Signatures hold as many elements as ``MOST_SIGNATURES`` allows: the more they
    hold, the fewer unlinked sets share them.
    """
    differences = high * (100 - percent) // percent
    if comb(differences + 3, 3) <= MOST_SIGNATURES:
        return 1, differences + 3 if differences else 1, differences, 1.0, 0
    for elements in np.arange(12, 1, -0.5).tolist():
        best = None
        for parts in range(2, 8):
            for left_out in range(1, parts):
                subsets = comb(parts, left_out)
                for partitions in range(1, MOST_SIGNATURES // subsets + 1):
                    share = elements * parts / (parts - left_out) * partitions / low
                    if share > 1:
                        break
                    free = exp(-differences * share / partitions / parts)
                    hit = sum(comb(parts, i) * free**i * (1 - free) ** (parts - i) for i in range(parts - left_out, parts + 1))
                    if (1 - hit) ** partitions <= MISS:
                        best = min(best or (MOST_SIGNATURES + 1,), (partitions * subsets, partitions, parts, left_out, share))
                        break
        if best:
            return *best[1:], LEAST_ELEMENTS if elements > 2 * LEAST_ELEMENTS - 2 else 1
    raise ValueError(f"no layout for sets of {low} to {high} elements at {percent} %")
