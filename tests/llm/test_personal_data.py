"""Places of personal data against Python's regular expressions. All texts, numbers and addresses are made up for these tests."""

from __future__ import annotations

import random
import re

import pytest

from ledgerlake.llm.personal_data import KINDS, as_text, personal_data, reliabilities

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PIECES = ["a.b%c@mail.example.com", "x@y", "@", "_", "10.0.0.1", "300.1.2.3", "1.2.3.4.5.6.7.8", "007.1.1.255", "+1 (269) 555-3296"]
PIECES += ["4111 1111 1111 1111", "4111111111111111", "4111111111111112", "+48 601", "word", "é😀", ".", "-", "12", "\n", "(at)", "v1.2.3"]


def luhn(digits: str) -> bool:
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def fits(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    return kind == "email" or (10 <= len(digits) <= 15 if kind == "phone" else 14 <= len(digits) <= 19 and luhn(digits))


def by_python(text: str | None) -> list[tuple[int, int, int]]:
    spans = [(m.start(), k, m.end()) for k, kind in enumerate(KINDS) for m in re.finditer(PATTERNS[kind], text or "") if fits(kind, m[0])]
    return [(start, end, kind) for start, kind, end in sorted(spans)]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(12)
    texts = ["".join(rng.choice(PIECES) + rng.choice(["", " ", " "]) for _ in range(rng.randint(1, 30))) for _ in range(400)]
    texts += [None, "", " ", "a@b.com_x@y.com", "a@b.com" * 3]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, texts[0], 1, "x")], "doc_id long, text string, base int, spans string").repartition(3)


def test_base_spans_match_python(docs):
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    found = personal_data(docs).collect()
    assert len(found) == docs.count()
    for doc_id, base, spans in found:
        assert [tuple(s) for s in base] == by_python(texts[doc_id])
        assert set(base) <= set(spans) and spans == sorted(spans, key=lambda s: (s.start, s.kind))


def test_long_texts(spark):
    texts = ["x" * 300_000, "1" * 300_000, "a@" + "b." * 100_000, "1." * 100_000, "+1 (" * 50_000, "1 " * 100_000, "me@example.com " * 3_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.base for r in personal_data(docs).collect()}
    assert [len(found[i]) for i in range(7)] == [0, 0, 1, 25_000, 0, 0, 3_000]
    assert tuple(found[6][-1]) == (2_999 * 15, 2_999 * 15 + 14, 0)


def test_neighbours_and_disguised_addresses_are_added(spark):
    rng = random.Random(4)
    cards = ["4111111111111111", "5500005555555559", "4012888888881881"]
    rows = [(i, f"{rng.choice(['card', 'so', 'and'])} {rng.choice(cards)} then call +1 (269) 555-{rng.randint(1000, 9999)} now") for i in range(200)]
    rows += [(i, f"mail joe.{i}@mail.example.com or 10.1.2.{i % 250}") for i in range(200, 400)]
    rows += [(400, "+1 (269) 555-3296 4111111111111111 and"), (401, "mail joe.b [at] mail.example [dot] com"), (402, "token a4111111111111112b")]
    found = {r.doc_id: r.found for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", as_text("spans").alias("found")).collect()}
    assert found[400] == "phone:0:17,card:18:34"
    assert found[401] == "email:5:38"
    assert found[402] == ""
    assert found[200] == "email:5:29,ip:33:43"


def test_no_rows(docs):
    assert personal_data(docs.limit(0)).collect() == []


def test_labelers_that_agree_are_trusted():
    # Votes are digits in base 3. The last labeler says yes to everything, the first three agree with each other.
    chance = reliabilities({(0, int("1111", 3)): 900, (0, int("0001", 3)): 300, (0, int("2221", 3)): 5})
    assert chance[0, int("1111", 3)] > 0.99 and chance[0, int("0001", 3)] < 0.01
