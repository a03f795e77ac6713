"""Language identification in two steps: the family first, then the language within it.

Both steps let linear support vector machines vote, one for each pair of families and for each pair of
languages in a family. They see how often hashed sequences of three letters or gaps occur in a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Language codes by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "pl", "ru", "sk", "uk"),
}
# About so many texts of each language are used to fit the machines.
TRAINING_TEXTS = 1_000
BITS = 12
STEPS, PENALTY = 4_000, 1e-4
BLOCK_CHARS = 1 << 20
UNDETERMINED = "und"

# Every ASCII byte that is no letter becomes a blank.
_LETTERS_ONLY = np.array([b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)], dtype=np.uint32)


def family(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def frequencies(text: str) -> np.ndarray:
    """A vector of length one with the weight of each hashed letter sequence, and a constant."""
    counts = np.zeros(1 << BITS)
    for at in range(0, len(text), BLOCK_CHARS):
        b = _LETTERS_ONLY[np.frombuffer(f" {text[at : at + BLOCK_CHARS].lower()} ".encode(), dtype=np.uint8)]
        code = (b[:-2] << np.uint32(16) | b[1:-1] << np.uint32(8) | b[2:]) * np.uint32(2654435761)
        counts += np.bincount(code >> np.uint32(32 - BITS), minlength=1 << BITS)
    counts[(0x202020 * 2654435761 & 0xFFFFFFFF) >> (32 - BITS)] = 0  # only gaps
    return np.append(counts / max(np.sqrt(counts @ counts), 1.0), 1.0)


def separating_weights(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """A linear support vector machine, fitted by averaged sub-gradient steps on small batches."""
    rng = np.random.default_rng(0)
    weights, total = np.zeros(vectors.shape[1]), np.zeros(vectors.shape[1])
    by_sign = [np.flatnonzero(signs == s) for s in (-1, 1)]
    for step in range(1, STEPS + 1):
        batch = np.concatenate([rng.choice(own, 8) for own in by_sign])  # both sides weigh the same
        x, y = vectors[batch], signs[batch]
        wrong = y * (x @ weights) < 1
        rate = 1 / (PENALTY * (step + 1000))
        weights = (1 - rate * PENALTY) * weights + rate / len(batch) * (y[wrong] @ x[wrong])
        total += weights * (step > STEPS // 2)
    return total / (STEPS - STEPS // 2)


class Model(NamedTuple):
    """``pairs[i]`` (level, a, b): machine ``i`` says ``a`` above 0 and ``b`` below; families have level ''."""

    families: dict[str, list[str]]
    pairs: list[tuple[str, str, str]]
    weights: np.ndarray

    def vote(self, level: str, names: list[str], margins: np.ndarray) -> tuple[str, float]:
        """The name with most votes, then the largest margins, and the smallest margin by which it won a vote."""
        votes = {name: [0.0, 0.0, np.inf] for name in names}
        for (own, a, b), margin in zip(self.pairs, margins):
            if own == level:
                winner = votes[a if margin >= 0 else b]
                winner[:] = winner[0] + 1, winner[1] + abs(margin), min(winner[2], abs(margin))
        best = max(names, key=lambda name: votes[name][:2])
        return best, votes[best][2]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.families or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        margins = self.weights @ frequencies(text)
        name, first = self.vote("", sorted(self.families), margins)
        language, second = self.vote(name, self.families[name], margins)
        return language, float(1 / (1 + np.exp(-2 * min(first, second))))


def train(docs: DataFrame, texts: int = TRAINING_TEXTS) -> Model:
    """Fit a model on ``docs`` (doc_id, text, lang); rows without text or lang are left out.

    About ``texts`` rows of each language are used, chosen by a hash of the doc_id. Each machine is
    fitted by a task of its own.
    """
    known = docs.where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}  # one row per language
    families: dict[str, list[str]] = {}
    for language in sorted(counts):
        families.setdefault(family(language), []).append(language)
    pairs = [("", a, b) for a, b in combinations(sorted(families), 2)]
    pairs += [(name, a, b) for name, members in families.items() for a, b in combinations(members, 2)]
    if not pairs:
        return Model(families, [], np.zeros((0, (1 << BITS) + 1)))
    share = F.create_map(*[F.lit(x) for language, n in counts.items() for x in (language, texts / n)])
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    roles = {lang: [(i, 1 if (lang if level else family(lang)) == a else -1) for i, (level, a, b) in enumerate(pairs) if (lang if level else family(lang)) in (a, b)] for lang in counts}
    role = "array<struct<machine: int, sign: int>>"
    roles = F.create_map(*[x for lang, own in roles.items() for x in (F.lit(lang), F.array(*[F.struct(F.lit(m), F.lit(s)) for m, s in own]).cast(role))])
    rows = chosen.select("text", F.explode(roles[F.col("lang")]).alias("role")).select("text", "role.*")

    def fitted(table: pa.Table) -> pa.Table:
        table = table.sort_by([("text", "ascending")])
        signs = table["sign"].to_numpy()
        both = len(set(signs.tolist())) == 2
        vectors = np.array([frequencies(t.as_py()) for t in table["text"]])
        weights = separating_weights(vectors, signs) if both else np.zeros((1 << BITS) + 1)
        return pa.table({"machine": table["machine"][:1], "weights": pa.array([weights], pa.list_(pa.float64()))})

    weights = np.zeros((len(pairs), (1 << BITS) + 1))
    for machine, own in rows.groupBy("machine").applyInArrow(fitted, "machine int, weights array<double>").collect():
        weights[machine] = own
    return Model(families, pairs, weights)


def language(text: str, model: Model) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for a text column.

    ``lang`` is 'und', with score 0, for texts that are null or have no letters.
    """

    def predicted(texts: pa.Array) -> Iterator[tuple[str, float]]:
        return (model.predict(text.as_py()) for text in texts)

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        names, scores = zip(*predicted(texts))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return identify(text)
