"""Packing of tokenized documents into training sequences by minimum bin slack.

A document longer than a sequence fills whole sequences first. What remains of the
documents is packed in windows of a few thousand: the longest remainder opens a
sequence, and a subset-sum search over the counts of the other lengths finds the
set that comes closest to filling it. Reachable sums are the bits of one integer,
so that a step of the search is a shift and an or, and the set is read back from the
saved steps. The same set is used as often as the counts allow.

A gap that no set fills is closed by cutting one more remainder. The last sequence
of a partition, which nothing can fill, is cut at powers of two.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tokens import part_encoder
from tessera.llm.words import record_batches, rows

#: Remainders of documents that are packed together.
WINDOW = 4_096

_PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()),
])
_PIECES_DDL = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode whole texts, each followed by ``end_id``, and pack them.

    Returns the pieces: doc_id, start (ids of the document before the piece), ids
    (little-endian unsigned 32-bit numbers), doc_tokens, sequence_id and offset in the
    sequence. Each id lies in one piece. Sequences hold ``capacity`` ids, a power of
    two, or a smaller power of two. A null text has the end id only; null and repeated
    document ids are packed like others. Documents are packed where they are read:
    nothing is shuffled, and a task holds one window.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(
        lambda batches: record_batches(_pack(batches, tokenizer, end_id, capacity), _PIECES, size=1024), _PIECES_DDL
    )


def _pack(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, capacity: int) -> Iterator[tuple]:
    sequence = TaskContext.get().partitionId() << 33
    encoder, end = part_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
    held: list[tuple] = []

    def placed(pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in pieces:
            yield doc_id, start, ids, total, sequence, offset
            offset += len(ids) // 4

    for doc_id, text in rows(batches, "id", "text"):
        ids = encoder.encode(text) + end
        total = len(ids) // 4
        whole = total - total % capacity
        for start in range(0, whole, capacity):
            yield from placed([(doc_id, start, ids[4 * start : 4 * (start + capacity)], total)])
            sequence += 1
        if total > whole:
            held.append((doc_id, whole, ids[4 * whole :], total))
        if len(held) >= WINDOW:
            full, held = fill_sequences(held, capacity)
            for pieces in full:
                yield from placed(pieces)
                sequence += 1
    full, held = fill_sequences(held, capacity)
    for pieces in [*full, *_powers_of_two(held)]:
        yield from placed(pieces)
        sequence += 1


def _cut(piece: tuple, length: int) -> tuple[tuple, tuple]:
    doc_id, start, ids, total = piece
    return (doc_id, start, ids[: 4 * length], total), (doc_id, start + length, ids[4 * length :], total)


def fill_sequences(pieces: list[tuple], capacity: int) -> tuple[list[list[tuple]], list[tuple]]:
    """Full sequences of (doc_id, start, ids, doc_tokens) pieces, and the few that fill none."""
    by_length: dict[int, list[tuple]] = defaultdict(list)
    left = 0
    for piece in pieces:
        by_length[len(piece[2]) // 4].append(piece)
        left += len(piece[2]) // 4
    sequences = []
    while left >= capacity:
        counts = {n: len(p) for n, p in by_length.items() if p}
        chosen = closest_set(counts, capacity)
        for _ in range(min(counts[n] // k for n, k in chosen.items())):
            sequence = [by_length[n].pop() for n, k in chosen.items() for _ in range(k)]
            gap = capacity - sum(n * k for n, k in chosen.items())
            if gap:
                # No other set comes closer, so every other piece is longer than the gap.
                piece = next((p for n, p in by_length.items() if p and n > gap), None)
                if piece is None:
                    return sequences, [*sequence, *(p for same in by_length.values() for p in same)]
                head, rest = _cut(piece.pop(), gap)
                sequence.append(head)
                by_length[len(rest[2]) // 4].append(rest)
            sequences.append(sequence)
            left -= capacity
            if gap:
                break
    return sequences, [p for same in by_length.values() for p in same]


def closest_set(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each length fill a sequence best, the longest length being one of them."""
    longest = max(counts)
    target = capacity - longest
    within = (1 << target + 1) - 1
    sums, steps = 1, []
    for length in sorted(counts, reverse=True):
        usable = min(counts[length] - (length == longest), target // length)
        times = 1
        while usable > 0 and not sums >> target:
            times = min(times, usable)
            steps.append((length, times, sums))
            sums |= sums << length * times & within
            usable -= times
            times *= 2
        if sums >> target:
            break
    chosen = {longest: 1}
    total = sums.bit_length() - 1
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + times
            total -= length * times
    return chosen


def _powers_of_two(pieces: list[tuple]) -> Iterator[list[tuple]]:
    """Sequences of falling powers of two that hold all pieces without padding."""
    left = sum(len(p[2]) // 4 for p in pieces)
    pieces = pieces[::-1]
    while left:
        room = 1 << left.bit_length() - 1
        left -= room
        sequence = []
        while room:
            piece = pieces.pop()
            if len(piece[2]) // 4 > room:
                piece, rest = _cut(piece, room)
                pieces.append(rest)
            sequence.append(piece)
            room -= len(piece[2]) // 4
        yield sequence
