"""Vector codes against a search over all entries in plain Python. All vectors are made up for these tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from ledgerlake.llm.vector_codes import compress_vectors, nearest, with_group_error

ROWS = "vec_id long, embedding array<float>, label int, code int, numbers string"


def by_brute_force(vectors: list[tuple[int, list[float]]]) -> tuple[dict, list]:
    """Codes and errors by id, and the codebooks."""
    whole = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in vectors)
    width = len(whole[0][1]) // 8
    parts = [[v[p * width : p * width + width] for _, v in whole] for p in range(8)]
    books = [part[:16] for part in parts]

    def closest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, entry)), n) for n, entry in enumerate(book))

    for _ in range(6):
        for p, book in enumerate(books):
            chosen = [closest(point, book)[1] for point in parts[p]]
            for n in set(chosen):
                own = [point for point, c in zip(parts[p], chosen) if c == n]
                book[n] = [sum(x) // len(own) for x in zip(*own)]
            books[p] = book
    found = {}
    for row, (i, _) in enumerate(whole):
        best = [closest(parts[p][row], books[p]) for p in range(8)]
        found[i] = ("".join(f"{n:02x}" for _, n in best), sum(d for d, _ in best))
    return found, books


@pytest.mark.parametrize("count", [3, 150])
def test_codes_match_brute_force(spark, count):
    rng = random.Random(13)
    centres = [[rng.gauss(0, 1) for _ in range(24)] for _ in range(9)]
    vectors = [(i, [float(np.float32(x + rng.gauss(0, 0.2))) for x in rng.choice(centres)]) for i in range(count)]
    vectors[2] = (2, vectors[1][1])  # a tie between two entries
    odd = [(-1, None), (-2, [math.nan] * 24), (-3, [None] + [0.0] * 23), (-4, [math.inf] * 24)]
    rows = [(i, v, None if i % 5 == 0 else i % 3, 1, "x") for i, v in odd + vectors]
    coded, books = compress_vectors(spark.createDataFrame(rows, ROWS).repartition(5), carry=("label",))
    want, want_books = by_brute_force(vectors)
    found = with_group_error(coded, "label").collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == want and len(found) == count
    assert books.tolist() == want_books
    for r in found:
        assert r.group_error == sum(s.error for s in found if s.label == r.label)


def test_no_usable_vectors(spark):
    coded, books = compress_vectors(spark.createDataFrame([(1, None, 1, 1, "")], ROWS))
    assert coded.collect() == [] and books.size == 0


def test_unequal_lengths_are_refused(spark):
    rows = [(1, [1.0] * 8, 1, 1, ""), (2, [1.0] * 16, 1, 1, "")]
    with pytest.raises(ValueError, match="8 to 16"):
        compress_vectors(spark.createDataFrame(rows, ROWS))


def test_bounds_never_hide_the_nearest_entry():
    rng = np.random.default_rng(5)
    for size in (3, 300, 100_000):
        points, entries = rng.integers(-size, size, (500, 4)), rng.integers(-size, size, (16, 4))
        exact = np.square(points[:, None] - entries).sum(axis=2)
        pivots = entries[:4]
        to_pivots = np.sqrt(exact[:, :4]).astype(np.float32)
        found, distance = nearest(points, to_pivots, entries, pivots)
        assert (found == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
