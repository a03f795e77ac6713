"""Text quality: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

Features are runs of one and two words, and runs of one to three word shapes: the kinds of characters
in a word and whether it repeats the word before. Each is hashed to one of ``2 ** BITS`` weights. A
text's feature vector has length one, so long and short texts weigh the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm import words

BITS = 18
# Most labelled texts that the model is fitted on; they are read by one task.
TRAINING_TEXTS = 6_000
PASSES = 3
# Learning rate and its delay, and the strengths of the absolute and the squared penalty.
RATE, DELAY, ABSOLUTE, SQUARED = 0.3, 1.0, 0.02, 0.1


def _byte_kinds() -> np.ndarray:
    """One bit for each punctuation mark, and one each for small and capital letters, digits and non-ASCII."""
    kinds = np.zeros(256, dtype=np.uint64)
    marks = [b for b in range(0x21, 0x7F) if not chr(b).isalnum()]
    for bit, members in enumerate([range(0x61, 0x7B), range(0x41, 0x5B), range(0x30, 0x3A), range(0x80, 0x100), *([m] for m in marks)]):
        kinds[list(members)] = np.uint64(1 << bit)
    return kinds


_KINDS, _REPEATS = _byte_kinds(), np.uint64(1 << 63)


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text the numbers of its features and their values; a text without words has none."""
    for group in words.groups(texts):
        found = words.split_words(group, lower=False)
        shapes = np.bitwise_or.reduceat(_KINDS[found.data], found.starts) if len(found.starts) else found.hashes
        shapes[1:][found.hashes[1:] == found.hashes[:-1]] |= _REPEATS
        for start, stop in zip(found.offsets[:-1], found.offsets[1:]):
            if start == stop:
                yield np.empty(0, np.int64), np.empty(0)
                continue
            own, shape = found.hashes[start:stop], words.mixed(shapes[start:stop])
            runs = [words.shingles(own, n) for n in (1, 2)] + [~words.shingles(shape, n) for n in (1, 2, 3)]
            counts = np.unique(np.concatenate(runs) >> np.uint64(64 - BITS), return_counts=True)
            yield counts[0].astype(np.int64), counts[1] / np.sqrt((counts[1].astype(float) ** 2).sum())


def _leader_weights(sums: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """The weights that follow-the-regularised-leader derives from its sums of gradients."""
    shrunk = np.sign(sums) * np.maximum(np.abs(sums) - ABSOLUTE, 0)
    return -shrunk / ((DELAY + np.sqrt(squares)) / RATE + SQUARED)


def fit(examples: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """Weights of the features, the last one the intercept."""
    sums, squares = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    for _ in range(PASSES):
        for numbers, values, label in examples:
            at, x = np.append(numbers, 1 << BITS), np.append(values, 1.0)
            weights = _leader_weights(sums[at], squares[at])
            gradient = (1 / (1 + np.exp(-weights @ x)) - label) * x
            change = (np.sqrt(squares[at] + gradient**2) - np.sqrt(squares[at])) / RATE
            sums[at] += gradient - change * weights
            squares[at] += gradient**2
    return _leader_weights(sums, squares)


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> np.ndarray:
    """Weights learned from ``labels`` (doc_id, label 0 or 1) and the texts of ``docs``.

    Of more than ``most`` labels those first by a hash of their doc_id are used. Labels that are null or
    without a text are left out; without any label the weights are 0 and every score 0.5.
    """
    order = F.xxhash64("doc_id")
    chosen = labels.where("label is not null and doc_id is not null").orderBy(order, "doc_id", "label").limit(most)
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``most`` rows

    def fitted(table: pa.Table) -> pa.Table:
        table = table.sort_by([("order", "ascending"), ("label", "ascending"), ("text", "ascending")])
        found = (f for chunk in table["text"].chunks for f in features(chunk))
        weights = fit([(*f, label) for f, label in zip(found, table["label"].to_pylist())])
        return pa.table({"number": np.flatnonzero(weights), "weight": weights[weights != 0]})

    rows = texts.select("text", "label", order.alias("order")).groupBy().applyInArrow(fitted, "number long, weight double")
    weights = np.zeros((1 << BITS) + 1)
    for number, weight in rows.collect():  # at most one row per weight
        weights[number] = weight
    return weights


def quality_score(text: str, weights: np.ndarray) -> Column:
    """The probability, 0 to 1, that ``text`` has label 1; null and empty texts get the intercept's."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([float(1 / (1 + np.exp(-(weights[-1] + weights[n] @ x)))) for n, x in features(texts)], pa.float64())

    return score(text)
