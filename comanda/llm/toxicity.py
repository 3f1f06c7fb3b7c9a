"""Toxic texts, learnt from confirmed examples and from texts that nobody has judged.

Texts without a label may be toxic too, so they can't stand for harmless ones. Their
average risk of being called toxic is that of harmless texts plus a known part from toxic
ones; the examples tell that part, and the share of toxic texts tells its size. Taking it
away leaves the risk of harmless texts, which can't be negative. Whenever the estimate
falls below zero, the classifier has begun to learn single texts by heart, and the step is taken back.

Features are whole words and their beginnings, so that other forms of a word count as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from comanda.llm.shingles import LOWER, mix, slices, text_bytes
from comanda.llm.tokens import output_schema
from comanda.llm.windows import hashes, prefix_hashes

#: Bits of a feature's number, and the bytes of the word beginnings that are features.
BITS, BEGINNINGS = 20, (3, 4, 5, 6, 7, 8)
#: A feature must be in this many examples, and texts with it must be toxic with this chance.
LEAST_EXAMPLES, LEAST_CHANCE = 5, 0.3
STEPS, RATE, DECAY = 300, 0.05, 1e-5

#: Letters in lower case, and 0 for all other bytes; those of letters outside ASCII stay.
LETTER = np.where((LOWER >= 128) | (LOWER >= 97) & (LOWER <= 122), LOWER, 0).astype(np.uint8)


class Classifier(NamedTuple):
    """Features with a weight, their weights, and what is added to the sum for every text."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The text and the number of each feature, by kind of feature; numbers in a text may repeat."""
    letters = LETTER[data]
    is_letter = np.zeros(len(data) + 2, bool)
    is_letter[1:-1] = letters > 0
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(is_letter[1:] & (~is_letter[:-1] | edge))
    end = np.flatnonzero(is_letter[:-1] & (~is_letter[1:] | edge))
    text = np.searchsorted(offsets, start, side="right") - 1
    total = prefix_hashes(letters)
    for size in (0, *BEGINNINGS):
        if size:
            longer = end - start > size
            start, end, text = start[longer], end[longer], text[longer]
        found = hashes(total, start, start + size if size else end)
        yield text, (mix(found + np.uint64(size)) >> np.uint64(64 - BITS)).astype(np.int64)


def _distinct(found: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    text, number = (np.concatenate(x) for x in zip(*found, strict=True))
    both = np.unique(text << BITS | number)
    return both >> BITS, both & ((1 << BITS) - 1)


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit(examples: list[np.ndarray], others: list[np.ndarray], prior: float) -> Classifier:
    """Weights that minimise the corrected risk of linear scores, given the distinct features of each text."""
    sides = []
    for texts in (examples, others):
        number = np.concatenate([np.zeros(0, np.int64), *texts])
        sides.append((number, np.repeat(np.arange(len(texts)), [len(t) for t in texts]), max(1, len(texts))))
    seen, everywhere = (np.bincount(number, minlength=1 << BITS) for number, _, _ in sides)
    chosen = np.flatnonzero((seen >= LEAST_EXAMPLES)
                            & (prior * seen / sides[0][2] >= LEAST_CHANCE * everywhere / sides[1][2]))
    place = np.full(1 << BITS, -1)
    place[chosen] = np.arange(len(chosen))
    (p, p_text, n_p), (u, u_text, n_u) = ((place[number][place[number] >= 0], text[place[number] >= 0], n)
                                          for number, text, n in sides)
    # Adam, with the bias as the last weight
    w, mean, square = (np.zeros(len(chosen) + 1) for _ in range(3))
    for step in range(1, STEPS + 1):
        toxic = _chance(np.bincount(p_text, w[p], n_p) + w[-1])
        other = _chance(np.bincount(u_text, w[u], n_u) + w[-1])
        to_toxic, to_other = prior * toxic * (1 - toxic) / n_p, other * (1 - other) / n_u
        if other.mean() >= prior * toxic.mean():
            to_toxic = -2 * to_toxic
        else:
            to_other = -to_other
        slope = np.bincount(p, to_toxic[p_text], len(w)) + np.bincount(u, to_other[u_text], len(w)) + DECAY * w
        slope[-1] = to_toxic.sum() + to_other.sum()
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        w -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return Classifier(chosen, w[:-1], float(w[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, examples: int = 10_000, others: int = 20_000) -> Classifier:
    """Learn from the texts of ``docs`` that ``labels`` (doc_id, toxic) confirm as toxic, and from unjudged ones.

    The fit takes at most ``examples`` toxic documents and ``others`` documents whose label it doesn't look at,
    chosen by a hash of doc_id; one task learns from their features. The share of toxic
    documents is that of all labels. Labels that are null count for nothing. Without
    toxic examples, all texts score 0.
    """
    prior = labels.agg(F.avg("toxic")).first()[0]
    by_hash = (F.xxhash64("doc_id"), "doc_id")
    confirmed = labels.filter("toxic = 1").select("doc_id").distinct().orderBy(*by_hash).limit(examples)
    unjudged = docs.select("doc_id").distinct().orderBy(*by_hash).limit(others)
    chosen = confirmed.withColumn("example", F.lit(True)).unionByName(unjudged.withColumn("example", F.lit(False)))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("example", "text")  # at most examples + others ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for a, b in slices(offsets):
                text, number = _distinct(features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]))
                listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(b - a + 1)), pa.int32()),
                                                  pa.array(number, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column("example").slice(a, b - a), listed], ["example", "features"])

    def learn(table: pa.Table) -> pa.Table:
        example = table.column("example").to_numpy()
        texts = np.array([x.values.to_numpy() for x in table.column("features")] + [None], object)[:-1]
        made = fit(list(texts[example]), list(texts[~example]), prior)
        return pa.table({"feature": np.append(made.features, -1), "weight": np.append(made.weights, made.bias)})

    rows = [] if not prior else sample.mapInArrow(read, "example boolean, features array<int>").groupBy().applyInArrow(
        learn, "feature bigint, weight double").orderBy("feature").collect()  # at most 2 ** BITS + 1 rows
    if not rows:
        return Classifier(np.zeros(0, np.int64), np.zeros(0), -np.inf)
    return Classifier(np.array([r.feature for r in rows[1:]], np.int64), np.array([r.weight for r in rows[1:]], float), rows[0].weight)


def score_toxicity(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """The other columns but text, and score: how likely each text is toxic, from 0 to 1.

    Every whole text is read, and each feature counts once, however often it occurs. Null and empty
    texts score as texts without any feature. A column called score is replaced. Repeated rows
    stay. Empty input gives no rows.
    """
    others = [c for c in docs.columns if c not in ("text", "score")]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << BITS)
        weights[classifier.features] = classifier.weights
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            score = np.full(batch.num_rows, classifier.bias)
            for a, b in slices(offsets):
                found = features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                text, number = _distinct((t[weights[n] != 0], n[weights[n] != 0]) for t, n in found)
                score[a:b] += np.bincount(text, weights[number], b - a)
            chance = np.where(np.isneginf(score), 0, _chance(score))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(chance)], [*others, "score"])

    return docs.select(*others, "text").mapInArrow(rate, output_schema(docs, others, "score double"))
