"""Positional inverted index over documents, and phrase and proximity search in it.

The index is a table of segments. A segment holds a run of whole documents with up
to a fixed number of words: for each term the list of its positions, counted
through the segment's documents. Segments are built where the documents are read,
so that building moves no text, and each is searched on its own. A frequent term
only lengthens its list in each segment; no task gathers it.

A phrase is searched from its rarest term in the segment: the positions of that
term, less its offset in the phrase, are the candidate starts, and the lists of the
next rarest terms are intersected with them one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import LETTERS_AND_DIGITS, hash_words, record_batches, rows, split_words
from tessera.session import new_work_dir

SEGMENT_WORDS = 1_000_000
# Benchmark text that is sent to every task at a time.
QUERY_BYTES = 32 << 20
_CANDIDATES_AT_ONCE = 1 << 20

_SEGMENT = pa.schema([
    ("segment", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_words", pa.list_(pa.int64())),
    ("terms", pa.binary()), ("counts", pa.binary()), ("gaps", pa.binary()),
])
_SEGMENT_DDL = (
    "segment long, doc_ids array<long>, doc_words array<long>, terms binary, counts binary, gaps binary"
)
_SPAN = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_HITS = pa.schema([
    ("segment", pa.int64()), ("place", pa.int64()), ("doc_id", pa.int64()), ("n_words", pa.int64()), ("spans", _SPAN), ("items", pa.list_(pa.string())),
])
_HITS_DDL = (
    "segment long, place long, doc_id long, n_words long, "
    "spans array<struct<start: long, end: long>>, items array<string>"
)
_NEAR = pa.schema([("item_id", pa.string()), ("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])


@dataclass
class Segment:
    """Postings of a run of documents.

    ``postings`` are sorted (place of the term in ``terms``, position) pairs, packed
    into one number each; ``starts`` has the first position of each document and the
    end of the last.
    """

    doc_ids: list[int | None]
    starts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    postings: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of terms and how often they occur, 0 for unknown ones."""
        if not len(self.terms):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        place = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return place, np.where(self.terms[place] == hashes, self.counts[place], 0)

    def following(self, place: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """For each position the first one from there on in a term's list, or -1."""
        key = np.asarray(place, np.int64) << 32
        at = np.searchsorted(self.postings, key | positions)
        found = self.postings[np.minimum(at, len(self.postings) - 1)]
        return np.where((at < len(self.postings)) & (found >> 32 == key >> 32), found & 0xFFFFFFFF, -1)

    def document(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, side="right") - 1


def build_index(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", segment_words: int = SEGMENT_WORDS
) -> DataFrame:
    """Write the index of whole texts to a new folder and return it as a table of segments.

    Words are runs of ASCII letters and digits and of non-ASCII characters, with A-Z
    lower-cased. Null and empty texts have no words but stay listed.
    """
    folder = new_work_dir(docs.sparkSession, "phrase-index")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    segments = texts.mapInArrow(
        lambda batches: record_batches(_segments(batches, segment_words), _SEGMENT, size=1), _SEGMENT_DDL
    )
    segments.write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def phrase_matches(
    index: DataFrame, items: DataFrame, window: int = 13, id_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """For every indexed document the words that lie in a window of any item.

    A window is ``window`` consecutive words of an item, or all of a shorter item.
    Returns doc_id, n_words, spans (disjoint word ranges, end exclusive) and items
    (sorted ids, as text, of the items with windows in the document). Items without
    words match nothing; a null item id counts for spans but is not listed.

    Items are sent to the tasks in groups of bounded size, one pass over the index
    for each; a benchmark of less than 32 MB takes one.
    """
    asked = items.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // QUERY_BYTES + 1
    found = [_pass(index, asked.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == k), window) for k in range(passes)]
    hits = found[0]
    if passes > 1:
        for more in found[1:]:
            hits = hits.unionAll(more)
        # A document is known by its place, as ids may repeat.
        grouped = hits.groupBy("segment", "place", "doc_id", "n_words").agg(
            F.flatten(F.collect_list("spans")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
        hits = grouped.mapInArrow(lambda batches: record_batches(_merge_spans(batches), _HITS), _HITS_DDL)
    return hits.drop("segment", "place")


def _pass(index: DataFrame, items: DataFrame, window: int) -> DataFrame:
    phrases = _phrases(((r["id"], r["text"]) for r in items.toLocalIterator()), window)
    sent = index.sparkSession.sparkContext.broadcast(phrases)
    return index.mapInArrow(lambda batches: record_batches(_search(batches, sent.value), _HITS), _HITS_DDL)


def _segments(batches: Iterator[pa.RecordBatch], segment_words: int) -> Iterator[tuple]:
    number = TaskContext.get().partitionId() << 32
    ids, held, total = [], [], 0
    for doc_id, text in rows(batches, "id", "text"):
        ids.append(doc_id)
        held.append(hash_words(split_words(text, LETTERS_AND_DIGITS)))
        total += len(held[-1])
        if total >= segment_words:
            yield number, *_segment(ids, held)
            number += 1
            ids, held, total = [], [], 0
    if ids:
        yield number, *_segment(ids, held)


def _segment(ids: list[int | None], held: list[np.ndarray]) -> tuple:
    words = np.concatenate(held)
    order = np.argsort(words, kind="stable")
    terms, counts = np.unique(words[order], return_counts=True)
    gaps = np.diff(order, prepend=0)
    # A list starts with its first position, the rest are steps from one to the next.
    starts = (np.cumsum(counts) - counts).astype(np.int64)
    gaps[starts] = order[starts]
    return ids, [len(h) for h in held], terms.tobytes(), counts.astype(np.uint32).tobytes(), gaps.astype(np.uint32).tobytes()


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Segment]]:
    columns = "segment", "doc_ids", "doc_words", "terms", "counts", "gaps"
    for number, ids, lengths, terms, counts, gaps in rows(batches, *columns, step=1):
        counts = np.frombuffer(counts, np.uint32).astype(np.int64)
        steps = np.cumsum(np.frombuffer(gaps, np.uint32).astype(np.int64))
        starts = np.cumsum(counts) - counts
        before = np.where(starts > 0, steps[starts - 1], 0) if len(starts) else starts
        positions = steps - np.repeat(before, counts)
        postings = np.repeat(np.arange(len(counts), dtype=np.int64) << 32, counts) | positions
        yield number, Segment(ids, np.cumsum([0, *lengths]), np.frombuffer(terms, np.uint64), counts, postings)


@dataclass
class Phrases:
    """Distinct windows of one length: word hashes, a row each, and the items that have them."""

    hashes: np.ndarray
    items: list[set[str | None]]


def _phrases(items: Iterable[tuple[str | None, str | None]], window: int) -> list[Phrases]:
    by_length: dict[int, dict[bytes, set]] = {}
    for item, text in items:
        hashes = hash_words(split_words(text, LETTERS_AND_DIGITS))
        length = min(window, len(hashes))
        for start in range(len(hashes) - length + 1 if length else 0):
            key = hashes[start : start + length].tobytes()
            by_length.setdefault(length, {}).setdefault(key, set()).add(item)
    return [
        Phrases(np.frombuffer(b"".join(found), np.uint64).reshape(-1, length), list(found.values()))
        for length, found in by_length.items()
    ]


def _occurrences(segment: Segment, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(phrase, first position) of all occurrences of phrases of equal length, in parts."""
    length = hashes.shape[1]
    place, counts = segment.find(hashes)
    known = np.flatnonzero(counts.min(axis=1) > 0)
    rarest_first = np.argsort(counts[known], axis=1, kind="stable")
    listed = np.take_along_axis(counts[known], rarest_first, axis=1)[:, 0]
    first_posting = np.cumsum(segment.counts) - segment.counts
    # A part has whole phrases, so it may exceed the limit by one phrase's rarest list.
    part = np.cumsum(listed) // _CANDIDATES_AT_ONCE
    for chosen in np.split(np.arange(len(known)), np.flatnonzero(np.diff(part)) + 1):
        if not len(chosen):
            continue
        lengths, order = listed[chosen], rarest_first[chosen]
        terms = np.take_along_axis(place[known[chosen]], order, axis=1)
        begin = first_posting[terms[:, 0]]
        at = np.repeat(begin - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        phrase = np.repeat(np.arange(len(chosen)), lengths)
        start = (segment.postings[at] & 0xFFFFFFFF) - order[phrase, 0]
        keep = start >= 0
        for k in range(1, length):
            phrase, start = phrase[keep], start[keep]
            wanted = start + order[phrase, k]
            keep = segment.following(terms[phrase, k], wanted) == wanted
        phrase, start = phrase[keep], start[keep]
        inside = segment.document(start) == segment.document(start + length - 1)
        yield known[chosen[phrase[inside]]], start[inside]


def _search(batches: Iterator[pa.RecordBatch], phrases: list[Phrases]) -> Iterator[tuple]:
    for number, segment in _read_segments(batches):
        change = np.zeros(segment.starts[-1] + 1, np.int64)
        items: dict[int, set] = {}
        for group in phrases:
            for phrase, start in _occurrences(segment, group.hashes):
                np.add.at(change, start, 1)
                np.add.at(change, start + group.hashes.shape[1], -1)
                pairs = np.unique(np.stack([segment.document(start), phrase]), axis=1)
                for doc, found in pairs.T.tolist():
                    items.setdefault(doc, set()).update(group.items[found])
        hit = np.cumsum(change)[:-1] > 0
        for doc, doc_id in enumerate(segment.doc_ids):
            start, end = segment.starts[doc : doc + 2].tolist()
            spans = []
            if doc in items:
                edges = np.flatnonzero(np.diff(hit[start:end].astype(np.int8), prepend=0, append=0))
                spans = [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
            yield number, doc, doc_id, end - start, spans, sorted(items.get(doc, set()) - {None})


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for *key, spans, items in rows(batches, "segment", "place", "doc_id", "n_words", "spans", "items"):
        merged: list[dict] = []
        for span in sorted(spans, key=lambda s: s["start"]):
            if merged and span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(span)
        yield *key, merged, items


def proximity_matches(
    index: DataFrame, items: DataFrame, within: int, id_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """Places where all the words of an item lie within ``within`` words of a document, in any order.

    Returns item_id, doc_id, start and end (exclusive) of every range that starts
    with one of the words and is the shortest to hold all of them. As with phrases,
    items are sent to the tasks in groups of bounded size, one pass over the index for each.
    """
    asked = items.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).distinct()
    passes = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    found = []
    for k in range(passes):
        own = asked.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).toLocalIterator()
        terms = [(r["id"], np.unique(hash_words(split_words(r["text"], LETTERS_AND_DIGITS)))) for r in own]
        sent = index.sparkSession.sparkContext.broadcast([(i, t) for i, t in terms if len(t)])
        near = lambda batches, sent=sent: record_batches(_near(batches, sent.value, within), _NEAR)
        found.append(index.mapInArrow(near, "item_id string, doc_id long, start long, end long"))
    return reduce(DataFrame.unionAll, found)


def _near(batches: Iterator[pa.RecordBatch], asked: list[tuple], within: int) -> Iterator[tuple]:
    for _, segment in _read_segments(batches):
        first_posting = np.cumsum(segment.counts) - segment.counts
        for item, terms in asked:
            place, counts = segment.find(terms)
            if not counts.all():
                continue
            place = place[np.argsort(counts, kind="stable")]
            lists = [segment.postings[first_posting[p] :][: segment.counts[p]] & 0xFFFFFFFF for p in place]
            start = np.sort(np.concatenate(lists))
            end = start
            for p in place:
                found = segment.following(p, start)
                keep = (found >= 0) & (found < start + within)
                start, end = start[keep], np.maximum(end, found)[keep]
            doc = segment.document(start)
            inside = doc == segment.document(end)
            for d, a, b in zip(doc[inside].tolist(), start[inside].tolist(), end[inside].tolist(), strict=True):
                yield item, segment.doc_ids[d], a - int(segment.starts[d]), b + 1 - int(segment.starts[d])
