"""Words, word shingles and their 64-bit hashes.

Texts are cut into words on their UTF-8 bytes: a table maps every byte to
itself, to its lower-case form or to a space, and ``bytes.split`` does the
rest. Only ASCII letters change case, so the words of a text never depend on a
locale or a Unicode version.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

# Odd 64-bit constants of the splitmix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)

# Letters and digits make words: every other ASCII byte separates them.
LETTERS_AND_DIGITS = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
).lower()


def split_words(text: str | None, table: bytes | None = None) -> list[bytes]:
    """The words of ``text`` with A-Z lower-cased; none for null.

    Without ``table`` words are separated by ASCII white space; with
    ``LETTERS_AND_DIGITS`` also by punctuation and control characters.
    """
    if not text:
        return []
    data = text.encode("utf-8", "surrogatepass")
    return (data.translate(table) if table else data.lower()).split()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all 64 bits (the splitmix64 finalizer)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_A
    values = (values ^ (values >> np.uint64(27))) * _MIX_B
    return values ^ (values >> np.uint64(31))


def fold(seeds: np.ndarray, parts: Iterable[np.ndarray]) -> np.ndarray:
    """One hash of each column of ``parts``, which depends on their order."""
    for part in parts:
        seeds = mix((seeds + _GAMMA) ^ part)
    return seeds


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` consecutive words, in text order.

    A shorter text is one run; a text without words has none.
    """
    size = min(size, len(hashes))
    if size == 0:
        return hashes
    count = len(hashes) - size + 1
    return fold(np.full(count, size, np.uint64), (hashes[i : i + count] for i in range(size)))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a text."""
    return np.unique(shingle_hashes(hash_words(split_words(text)), size))


def rows(batches: Iterator[pa.RecordBatch], *columns: str, step: int = 256) -> Iterator[tuple]:
    """Rows of Arrow batches as Python tuples, converted a few at a time so that
    a batch of long texts is never held twice."""
    for batch in batches:
        picked = [batch.column(batch.schema.get_field_index(c)) for c in columns]
        for start in range(0, batch.num_rows, step):
            yield from zip(*[c.slice(start, step).to_pylist() for c in picked], strict=True)


def record_batches(
    records: Iterator[tuple], schema: pa.Schema, size: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Tuples in column order as Arrow batches of at most ``size`` rows."""
    held: list[tuple] = []
    for record in records:
        held.append(record)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(held: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    arrays = [pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
