"""Toxicity detection from confirmed toxic examples and unlabelled text.

Clean examples are rarely confirmed, so the classifier learns from positives and
from documents whose label is not looked at. The risk of calling an unlabelled text
toxic includes the toxic ones among it; their share, the class prior, times the same
risk over the positives is taken off. That difference estimates a risk and cannot be
negative: where it falls below zero the model has begun to fit single texts, and the
step goes the other way.

The model is a numpy logistic regression on the presence of words and word stems,
hashed into a fixed number of weights, so it can be sent to every task. Stems catch
inflected forms that no training document has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import LETTERS_AND_DIGITS, hash_words, record_batches, rows, split_words

WEIGHT_BITS = 18
#: Lengths of the stems, in bytes.
STEMS = (4, 5)
#: Greatest number of confirmed and of unlabelled documents that a model learns from.
POSITIVES, UNLABELLED = 3_000, 9_000
STEPS, STEP_SIZE, DECAY = 150, 0.1, 3e-4

_EXAMPLES = pa.schema([("positive", pa.bool_()), ("words", pa.binary())])


@dataclass
class Detector:
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        total = self.bias + float(self.weights[features(text)].sum())
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def features(text: str | None) -> np.ndarray:
    """Places of the distinct words of a text, and of their first bytes, among the weights."""
    words = set(split_words(text, LETTERS_AND_DIGITS))
    stems = {w[:n] + b"*" for n in STEMS for w in words if len(w) > n}
    words = hash_words([*words, *stems])
    return np.unique(words >> np.uint64(64 - WEIGHT_BITS)).astype(np.int32)


def train(docs: DataFrame, labels: DataFrame, prior: float | None = None, seed: int = 1) -> Detector:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic), both the training rows only.

    Documents labelled 1 are the positives; a sample of all documents, whatever their
    label, is the unlabelled text. Both are bounded samples by hash. ``prior`` is the
    share of toxic documents, by default that among the labels. Null labels and ids
    are ignored, null texts count as empty. Without positives nothing is toxic.
    """
    toxic = labels.select(F.col("doc_id").alias("id"), "toxic").filter("id is not null and toxic is not null")
    if prior is None:
        prior = toxic.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0] or 0.0
    order = F.xxhash64("id", F.lit(seed))
    confirmed = toxic.filter("toxic = 1").select("id").distinct().orderBy(order).limit(POSITIVES)
    texts = docs.select(F.col("doc_id").alias("id"), "text").filter("id is not null")
    share = min(1.0, UNLABELLED / max(1, texts.count()))
    sampled = texts.filter(F.pmod(F.xxhash64("id", F.lit(seed + 1)), F.lit(1 << 30)) < int(share * (1 << 30)))
    examples = (
        texts.join(F.broadcast(confirmed), "id")
        .select(F.lit(True).alias("positive"), "text")
        .unionAll(sampled.select(F.lit(False).alias("positive"), "text"))
    )
    found = examples.mapInArrow(
        lambda batches: record_batches(_examples(batches), _EXAMPLES), "positive boolean, words binary"
    ).collect()
    sides = [[np.frombuffer(r["words"], np.int32) for r in found if r["positive"] is side] for side in (True, False)]
    return fit(*sides, prior=min(max(prior, 1e-3), 0.999))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for positive, text in rows(batches, "positive", "text"):
        yield positive, features(text).tobytes()


def fit(positives: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> Detector:
    """Minimize the corrected risk of the logistic loss by Adam steps over all examples."""
    weights = np.zeros(1 << WEIGHT_BITS, np.float32)
    if not positives or not unlabelled:
        return Detector(weights, -30.0)
    examples = [*positives, *unlabelled]
    lengths = np.array([len(e) for e in examples])
    words = np.concatenate(examples)
    example = np.repeat(np.arange(len(examples)), lengths)
    # A word in one or two examples says nothing about others.
    count = np.bincount(words, minlength=len(weights))
    used = np.flatnonzero(count > 2)
    place = np.full(len(weights), -1)
    place[used] = np.arange(len(used))
    keep = place[words] >= 0
    word, example = place[words[keep]], example[keep]
    p, u = len(positives), len(unlabelled)
    model = np.zeros(len(used) + 1)
    model[-1] = np.log(prior / (1 - prior))
    speed, scale = np.zeros_like(model), np.zeros_like(model)
    for step in range(1, STEPS + 1):
        margin = model[-1] + np.bincount(example, model[word], minlength=p + u)
        toxic = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
        as_clean = np.logaddexp(0, margin)
        clean_risk = as_clean[p:].mean() - prior * as_clean[:p].mean()
        # Slopes of the two parts of the risk by each example's margin.
        found = np.concatenate([-prior * (1 - toxic[:p]) / p, np.zeros(u)])
        clean = np.concatenate([-prior * toxic[:p] / p, toxic[p:] / u])
        slope = found + clean if clean_risk >= 0 else -clean
        change = np.append(np.bincount(word, slope[example], minlength=len(used)), slope.sum())
        change[:-1] += DECAY * model[:-1]
        speed = 0.9 * speed + 0.1 * change
        scale = 0.99 * scale + 0.01 * change**2
        model -= STEP_SIZE * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-6)
    weights[used] = model[:-1]
    return Detector(weights, float(model[-1]))


def score(detector: Detector, text: str) -> Column:
    """Toxicity of a text column, 0 to 1; null and empty texts get that of a text without known words."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([detector.score(t.as_py()) for t in texts], pa.float64())

    return scored(F.col(text))
