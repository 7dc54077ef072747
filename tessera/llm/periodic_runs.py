"""Periodic runs of words, found on a grammar of the text.

A run is a stretch in which words a period apart are equal, several periods
long: a menu scraped over and over, a stuck generator, a repeated line. Runs
are found on a grammar, so that repeated text is examined once:

1. Re-Pair: neighbouring symbols that occur repeatedly become one new symbol,
   the most frequent pair first where pairs overlap. Pairs that do not overlap
   are replaced in the same pass. When few pairs repeat, the rest is paired up
   until each text is one symbol.
2. A run lies inside some symbol's text and crosses the boundary between its
   two halves. For each different symbol the runs across that boundary are
   computed once.
3. They hold wherever the symbol was put, which the first step has noted.
   Symbols inside a run see only a part of it; the longest intervals stay.

Everything is numpy on a few texts at a time; texts never leave their task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import hash_words, record_batches, rows, shingle_hashes

# Words of the texts that share one grammar, unless one text alone has more.
GRAMMAR_WORDS = 1 << 18
# Boundary and period pairs that are examined at once.
_AT_ONCE = 1 << 21

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(_RUN)), ("collapsed", pa.string())])


def periodic_runs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_length: int = 24,
    min_periods: int = 3,
    grammar_words: int = GRAMMAR_WORDS,
) -> DataFrame:
    """(id, n_words, runs, collapsed) for every row, repeated and null ids included.

    Words are separated by ASCII white space and compared exactly. ``runs`` lists
    every run as (start, length, period) in words, by start and then period:
    ``period`` is its smallest, its length is at least ``min_length`` and
    ``min_periods`` periods, and no neighbouring word continues it. ``collapsed``
    is the text with one period left of each run, its words joined by one space.
    A null text has no words and collapses to an empty one. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = texts.mapInArrow(
        lambda batches: record_batches(_search(batches, min_length, min_periods, grammar_words), _FOUND, size=512),
        "id long, n_words long, runs array<struct<start long, length long, period long>>, collapsed string",
    )
    return found.withColumnRenamed("id", id_col)


def _search(batches: Iterator[pa.RecordBatch], min_length: int, min_periods: int, grammar_words: int) -> Iterator[tuple]:
    ids, texts, size = [], [], 0
    for doc_id, text in rows(batches, "id", "text"):
        words = (text or "").encode("utf-8", "surrogatepass").split()
        if texts and size + len(words) > grammar_words:
            yield from _collapse(ids, texts, min_length, min_periods)
            ids, texts, size = [], [], 0
        ids.append(doc_id)
        texts.append(words)
        size += len(words)
    yield from _collapse(ids, texts, min_length, min_periods)


def _collapse(ids: list, texts: list[list[bytes]], min_length: int, min_periods: int) -> Iterator[tuple]:
    found = runs_in([hash_words(words) for words in texts], min_length, min_periods)
    for doc_id, words, runs in zip(ids, texts, found, strict=True):
        kept = words
        if runs:
            keep = np.ones(len(words), bool)
            for start, length, period in runs:
                keep[start + period : start + length] = False
            kept = [words[i] for i in np.flatnonzero(keep).tolist()]
        yield doc_id, len(words), runs, b" ".join(kept).decode("utf-8", "surrogatepass")


def runs_in(texts: list[np.ndarray], min_length: int, min_periods: int) -> list[list[tuple[int, int, int]]]:
    """The runs (start, length, period) of each text, given as hashes of its words."""
    sizes = np.array([len(t) for t in texts], np.int64)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if sizes.max(initial=0) < min_length:
        return found
    words = np.concatenate(texts)
    starts = np.cumsum(sizes) - sizes
    symbol, at, left, total = _grammar(words, np.repeat(np.arange(len(texts)), sizes), min_length)
    order = np.argsort(symbol, kind="stable")
    symbol, at = symbol[order], at[order]
    symbols, first, times = np.unique(symbol, return_index=True, return_counts=True)
    which, start, end, period = _crossing(words, at[first], left[order][first], total[order][first], min_length, min_periods)
    # From one place of each symbol to all its places.
    places = np.repeat(first[which] - np.cumsum(times[which]) + times[which], times[which]) + np.arange(times[which].sum())
    moved = at[places] - np.repeat(at[first[which]], times[which])
    start, end, period = (np.repeat(x, times[which]) for x in (start, end, period))
    for s, e, q in _longest(start + moved, end + moved, period):
        i = int(np.searchsorted(starts, s, side="right")) - 1
        while sizes[i] == 0:
            i -= 1
        found[i].append((s - int(starts[i]), e - s, q))
    return found


def _grammar(words: np.ndarray, text: np.ndarray, min_length: int) -> tuple[np.ndarray, ...]:
    """Every place of a symbol of ``min_length`` words or more: the symbol, its
    start, and the words of its left half and of both halves."""
    symbols = pd.factorize(words)[0].astype(np.int64)
    at, length = np.arange(len(words)), np.ones(len(words), np.int64)
    known, repeating, noted = int(symbols.max()) + 1, True, []
    while True:
        inside = text[1:] == text[:-1]
        if not inside.any():
            return tuple(np.concatenate(x) for x in zip(*noted, strict=True))
        pair, pairs = pd.factorize(symbols[:-1] * known + symbols[1:])
        if repeating:
            count = np.bincount(pair[inside], minlength=len(pairs))[pair]
            rank = np.where(inside & (count > 1), count * len(pairs) + pair, -1)
        else:
            rank = np.where(inside, 0, -1)
        # Of overlapping pairs the higher rank wins, and of equal ones every other.
        beside = np.concatenate([[-2], rank, [-2]])
        place = np.arange(len(rank))
        new = np.maximum.accumulate(np.where(rank != beside[:-2], place, 0))
        chosen = np.flatnonzero((rank >= 0) & ((place - new) % 2 == 0) & (rank >= beside[:-2]) & (rank >= beside[2:]))
        repeating = repeating and len(chosen) * 256 > len(rank)
        symbols[chosen] = known + pair[chosen]
        both = length[chosen] + length[chosen + 1]
        long = both >= min_length
        noted.append((symbols[chosen][long], at[chosen][long], length[chosen][long], both[long]))
        length[chosen] = both
        known += len(pairs)
        stay = np.ones(len(symbols), bool)
        stay[chosen + 1] = False
        symbols, at, length, text = symbols[stay], at[stay], length[stay], text[stay]


def _crossing(
    words: np.ndarray, at: np.ndarray, left: np.ndarray, total: np.ndarray, min_length: int, min_periods: int
) -> tuple[np.ndarray, ...]:
    """Runs across the inner boundary of each stretch: its index, and the run's start, end and period.

    A run of length L and period q has L - q words that equal the word q further
    on, in a row. Half of them, at least, lie on one side of the boundary or of
    the place one period before it, so one comparison of hashed word groups
    there excludes nearly all periods.
    """
    group = -(-min_length * (min_periods - 1) // min_periods // 2)
    groups = shingle_hashes(words, group)
    last = len(groups) - 1
    same = lambda i, j: groups[np.clip(i, 0, last)] == groups[np.clip(j, 0, last)]
    periods = total // min_periods
    found = []
    cuts = np.flatnonzero(np.diff(np.cumsum(periods) // _AT_ONCE)) + 1
    for part in np.split(np.arange(len(at)), cuts):
        which = np.repeat(part, periods[part])
        q = np.arange(len(which)) - np.repeat(np.cumsum(periods[part]) - periods[part], periods[part]) + 1
        low, high, middle = at[which], at[which] + total[which], at[which] + left[which]
        candidates = []
        for place in (middle, middle - q):
            ahead = (place + q + group <= high) & same(place, place + q)
            behind = (place - group >= low) & same(place - group, place - group + q)
            hit = np.flatnonzero((place >= low) & (place + q <= high) & (ahead | behind))
            candidates.append(np.stack([which[hit], q[hit], place[hit]]))
        hits = np.concatenate(candidates, axis=1)
        hits = hits[:, np.lexsort(hits[1::-1])]
        for own in np.split(hits, np.flatnonzero(np.diff(hits[0])) + 1, axis=1):
            while own.shape[1]:
                i, q0, place = own[:, 0].tolist()
                low, high = int(at[i]), int(at[i] + total[i])
                start = place - _equal(words[low:place][::-1], words[low + q0 : place + q0][::-1])
                end = place + q0 + _equal(words[place : high - q0], words[place + q0 : high])
                if end - start >= max(min_length, min_periods * q0):
                    found.append((i, start, end, q0))
                # Multiples of a period give the same stretch again.
                again = (own[1] % q0 == 0) & (own[2] >= start) & (own[2] + own[1] <= end)
                again[0] = True
                own = own[:, ~again]
    return tuple(np.array(found, np.int64).reshape(-1, 4).T)


def _equal(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common start of two arrays of equal length."""
    done, step = 0, 64
    while done < len(a):
        differ = a[done : done + step] != b[done : done + step]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, 4 * step
    return len(a)


def _longest(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Intervals that no other of the same period holds, each with its smallest
    period, by start and then period."""
    if not len(start):
        return
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = np.cumsum(np.diff(period, prepend=period[0]) > 0) * (end.max() + 1) + end
    keep = reach > np.concatenate([[-1], np.maximum.accumulate(reach)[:-1]])
    start, end, period = start[keep], end[keep], period[keep]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    first = np.concatenate([[True], (np.diff(start) != 0) | (np.diff(end) != 0)])
    found = np.stack([start, end, period])[:, first]
    yield from found[:, np.lexsort((found[2], found[0]))].T.tolist()
