"""Periodic runs against a search over every distance. All texts are made up for these tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from ledgerlake.llm.periodic_runs import periodic_runs, run_digests


def by_brute_force(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by start, then period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            if i > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            i += i == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def text_with_loops(rng: random.Random) -> str:
    words = [f"w{rng.randrange(rng.choice([1, 2, 3, 50]))}" for _ in range(rng.choice([1, 5, 20, 90, 300]))]
    for _ in range(rng.randrange(4)):
        start, period = rng.randrange(len(words)), rng.randint(1, 20)
        for i in range(start, min(len(words), start + period * rng.randint(3, 8))):
            words[i] = words[start + (i - start) % period]
    return rng.choice([" ", "\n", "\t "]).join(words)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(11)
    texts = [text_with_loops(rng) for _ in range(300)]
    texts += [None, "", " \n", "é " * 6, "é é é é é", "A a " * 10, "x " * 50_000, "one two three " * 20_000, texts[0], texts[0]]
    rows = [(i, t, "a", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[1], (None, texts[2], "b", 1)], "doc_id long, text string, runs string, found int").repartition(3)


def test_runs_match_brute_force(docs):
    for text, found in docs.select("text", periodic_runs("text")).collect():
        words = (text or "").split()
        if len(words) > 5_000:
            period = len(set(words))
            want = [(0, len(words), period)]
        else:
            want = by_brute_force(words)
        assert [tuple(run) for run in found.runs] == want
        assert found.collapsed == without_repeats(words, want)


def test_digests_name_the_strongest_run(docs):
    rows = {r.doc_id: r for r in run_digests(docs).collect()}
    assert len(rows) == docs.select("doc_id").distinct().count()
    for doc_id, text in docs.where("length(text) < 5000 or text is null").select("doc_id", "text").collect():
        runs = by_brute_force((text or "").split())
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        row = rows[doc_id]
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(without_repeats((text or "").split(), runs).encode()).hexdigest()


def test_no_rows(docs):
    assert run_digests(docs.limit(0)).collect() == []
