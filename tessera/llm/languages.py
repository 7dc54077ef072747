"""Language identification of whole and of mixed-language texts.

Each word gets a score for each language from its letter trigrams. The script of its
first letter narrows the candidates to languages that were seen in that script. The
best sequence of languages, where every switch costs a penalty, then labels spans of
the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import record_batches, rows

TABLE_BITS = 16
#: Greatest number of documents of each language that a model learns from, on average.
EXAMPLES = 1_000
SWITCH_PENALTY = 12.0
#: Taken off a word's score for languages that don't use its script.
OTHER_SCRIPT = 50.0
UNKNOWN = "und"

# First code points of the ranges of scripts; the letters up to the next entry belong to it.
SCRIPTS = {
    "Latin": 0x0000, "Greek": 0x0370, "Cyrillic": 0x0400, "Armenian": 0x0530, "Hebrew": 0x0590, "Arabic": 0x0600,
    "Indic": 0x0900, "Thai": 0x0E00, "Tibetan": 0x0F00, "Georgian": 0x10A0, "Jamo": 0x1100, "Ethiopic": 0x1200,
    "Khmer": 0x1780, "Latin extended": 0x1E00, "Greek extended": 0x1F00, "Kana": 0x3040, "Han": 0x3400,
    "Hangul": 0xAC00, "Compatibility": 0xF900,
}
_STARTS = np.array(list(SCRIPTS.values()))
_NO_LETTERS = re.compile(r"[\W\d_]+")

_COUNTS = pa.schema([("lang", pa.string()), ("grams", pa.binary()), ("scripts", pa.binary())])
_LABEL = pa.struct([
    ("lang", pa.string()),
    ("share", pa.float64()),
    ("spans", pa.list_(pa.struct([("words", pa.int64()), ("lang", pa.string())]))),
])


def word_grams(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed trigrams of the words of a text, each word's first trigram, and its script.

    A word is a run of letters in lower case; a space stands on both of its sides.
    """
    words = _NO_LETTERS.sub(" ", (text or "").lower()).strip()
    if not words.isascii() and not words.replace(" ", "").isalpha():
        # Fractions and the like count as word characters.
        words = " ".join("".join(c if c.isalpha() else " " for c in words).split())
    if not words:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = np.frombuffer(f" {words} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    grams = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - TABLE_BITS)
    starts = np.flatnonzero(codes[:-2] == 32)
    return grams, starts, np.searchsorted(_STARTS, codes[starts + 1], side="right") - 1


@dataclass
class LanguageModel:
    langs: list[str]
    #: Log-probability of each trigram, a row for each language, and penalty of each script, a column for each.
    grams: np.ndarray
    scripts: np.ndarray

    def label(self, text: str | None) -> dict:
        grams, starts, scripts = word_grams(text)
        if not len(starts) or not self.langs:
            return {"lang": UNKNOWN, "share": 0.0, "spans": []}
        scores = np.stack([np.add.reduceat(own[grams], starts) for own in self.grams], axis=1) - self.scripts[scripts]
        path = best_path(scores, SWITCH_PENALTY)
        letters = np.diff(starts, append=len(grams) + 1) - 1
        by_lang = np.bincount(path, letters, minlength=len(self.langs))
        edges = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(path)]
        spans = [{"words": b - a, "lang": self.langs[path[a]]} for a, b in zip(edges, edges[1:], strict=False)]
        main = int(by_lang.argmax())
        return {"lang": self.langs[main], "share": float(by_lang[main] / letters.sum()), "spans": spans}


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The labels with the greatest sum of scores less ``penalty`` for each switch (Viterbi)."""
    main = int(scores.sum(axis=0).argmax())
    gain = np.cumsum(scores - scores[:, main : main + 1], axis=0)
    run = (gain - np.minimum(np.minimum.accumulate(gain, axis=0), 0)).max()
    ends = gain.max() + (gain[-1] - np.minimum(gain.min(axis=0), 0)).max()
    # A path with the main language in it has a switch for each run in another one, and a
    # path without it gains most at both ends. If neither pays, there is no switch.
    if run <= penalty and ends <= penalty:
        return np.full(len(scores), main)
    words = scores.tolist()
    total, totals = words[0], []
    for word in words[1:]:
        totals.append(total)
        switched = max(total) - penalty
        total = [max(t, switched) + s for t, s in zip(total, word, strict=True)]
    path = [total.index(max(total))]
    for total in reversed(totals):
        best = max(total)
        path.append(path[-1] if total[path[-1]] >= best - penalty else total.index(best))
    return np.array(path[::-1])


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from the rows of ``docs`` with a language, a bounded sample by hash of each language's distinct texts.

    Rows with a null text or language are ignored. Without any, every text is unknown.
    """
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    labelled = labelled.filter("lang is not null and text is not null")
    counts = labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n"))
    share = F.least(F.lit(1.0), F.lit(float(EXAMPLES)) / F.col("n")) * F.lit(float(1 << 30))
    sampled = labelled.join(F.broadcast(counts), "lang").filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share)
    found = (
        sampled.select("lang", "text")
        .distinct()
        .repartition("lang")
        .mapInArrow(lambda batches: record_batches(_count(batches), _COUNTS, size=8), "lang string, grams binary, scripts binary")
    )
    grams: dict[str, np.ndarray] = {}
    scripts: dict[str, np.ndarray] = {}
    for row in found.toLocalIterator():
        for kept, column in ((grams, "grams"), (scripts, "scripts")):
            kept[row["lang"]] = kept.get(row["lang"], 0) + np.frombuffer(row[column], np.int64)
    langs = sorted(grams)
    if not langs:
        return LanguageModel([], np.zeros((0, 1 << TABLE_BITS), np.float32), np.zeros((len(SCRIPTS), 0)))
    seen = np.stack([grams[lang] for lang in langs], axis=1) + 0.1
    words = np.stack([scripts[lang] for lang in langs], axis=1)
    used = words >= 0.01 * words.sum(axis=0)
    # A script that no language uses leaves all of them as candidates.
    narrowed = np.where(used | ~used.any(axis=1, keepdims=True), 0.0, OTHER_SCRIPT)
    return LanguageModel(langs, np.ascontiguousarray(np.log(seen / seen.sum(axis=0)).T, np.float32), narrowed)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    found: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for lang, text in rows(batches, "lang", "text"):
        grams, _, scripts = word_grams(text)
        if lang not in found:
            found[lang] = np.zeros(1 << TABLE_BITS, np.int64), np.zeros(len(SCRIPTS), np.int64)
        found[lang][0][:] += np.bincount(grams, minlength=1 << TABLE_BITS)
        found[lang][1][:] += np.bincount(scripts, minlength=len(SCRIPTS))
    for lang, counts in found.items():
        yield lang, counts[0].tobytes(), counts[1].tobytes()


def label(model: LanguageModel, text: str) -> Column:
    """A struct of the main language of a text column, its share of the letters, and all spans.

    Null texts and texts without letters are ``und`` with a share of 0 and no spans. A
    span has a number of words and their language.
    """

    @F.arrow_udf("lang string, share double, spans array<struct<words: long, lang: string>>")
    def labelled(texts: pa.Array) -> pa.Array:
        return pa.array([model.label(t.as_py()) for t in texts], _LABEL)

    return labelled(F.col(text))
