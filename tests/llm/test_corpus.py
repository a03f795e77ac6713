"""Corpus operations on small rows against brute-force versions, odd rows included.

All texts are made up for these tests.
"""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlake.llm import (
    decontaminate,
    exact_dedup,
    language_id,
    line_dedup,
    mixing,
    near_dedup,
    passage_dedup,
    preference_format,
    quality,
    tables,
    url_rules,
    words,
)
from ledgerlake.llm.components import connected_components
from ledgerlake.llm.fm_index import FMIndex

DOCS = "doc_id long, text string, source string, kept string, score string"
VOCABULARY = [f"w{i}" for i in range(400)]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, and odd rows; ``kept`` and ``score`` clash with results' names."""
    rng = random.Random(3)
    base = [sentence(rng, rng.randint(1, 120)) for _ in range(25)]
    texts = base + [base[0].replace(" ", "\t\n"), base[1], base[1] + " ", None, None, "", " \n", "é", "x" * 90_000]
    for text in base:
        own = text.split()
        own[len(own) // 2] = "other"
        texts.append(" ".join(own))
    texts += [f"{sentence(rng, 30)}.\n{base[2]}. {sentence(rng, 30)}" for _ in range(3)]
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "a", "b") for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, base[4], "s1", "a", "b"), (5, "the id of another text", "s1", "a", "b")]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def rows(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_words_match_python():
    texts = ["A b  a\tB", "", None, "é É\x0bx", "x" * 70_000 + " y", "  "]
    found = words.split_words([(t or "").encode() for t in texts])
    assert np.diff(found.offsets).tolist() == [len((t or "").encode().lower().split()) for t in texts]
    a, b, c, d = found.hashes[:4]
    assert a == c and b == d and a != b


def test_exact_duplicates(docs):
    plain = {}
    for doc_id, text in rows(docs, "doc_id", "text"):
        plain.setdefault(re.sub(r"[\x20\x09-\x0D]+", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id))
    want = sorted(((i, sorted(g)[0][2], len(g)) for g in plain.values() for _, _, i in g), key=str)
    for options in ({}, {"chars": 7}, {"fields": ((3, 2), (5, 2))}):  # short pieces; fingerprints that collide
        got = exact_dedup.exact_duplicates(docs, **options)
        assert sorted(rows(got, "doc_id", "keep_id", "group_size"), key=str) == want


def test_exact_copies_leave_other_texts_with_their_id(spark):
    texts = [(0, "one text"), (1, "one text"), (1, "another text"), (2, None), (None, "one text")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    left = rows(corpus_pipeline.drop_exact_copies(spark, docs, ""), "doc_id", "text")
    assert sorted(left, key=str) == sorted([texts[0], *texts[2:]], key=str)


def test_pipeline_hands_long_texts_to_python_in_small_batches(spark):
    @F.arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts), pa.int64())

    own = spark.newSession()
    docs = own.range(0, 40, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.concat("id", F.lit(" ")), F.lit(100_000)).alias("text"))
    corpus_pipeline.drop_exact_copies(own, docs, "")
    sizes = [n for n, in docs.select(batch_bytes("text")).collect()]
    assert len(sizes) == 40 and max(sizes) < 5_000_000


def test_near_duplicates(docs):
    def shingles(text):
        own = (text or "").encode().lower().split()
        return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()

    known = [(i, shingles(t)) for i, t in rows(docs, "doc_id", "text")]
    part = {i: i for i, _ in known}
    for i, a in known:
        for j, b in known:
            if None not in (i, j) and a and b and 100 * len(a & b) >= 80 * len(a | b) and part[i] != part[j]:
                low, high = sorted((part[i], part[j]))
                part = {k: low if v == high else v for k, v in part.items()}
    want = sorted(((i, len(s), part[i], part[i] == i) for i, s in known), key=str)
    got = near_dedup.near_duplicates(docs)
    assert sorted(rows(got, "doc_id", "n_shingles", "component_id", "kept"), key=str) == want


def test_chunk_keys_meet_below_the_distance():
    rng = np.random.default_rng(0)
    reach = near_dedup.CHUNKS * (near_dedup.CHUNK_ERRORS + 1) - 1
    for _ in range(50):
        a = rng.integers(0, 1 << 16, near_dedup.POSITIONS).astype(np.uint16)
        b = a.copy()
        b[rng.choice(len(a), reach, replace=False)] ^= 1
        keys = near_dedup.chunk_keys(np.stack([a, b]))
        assert (keys[0] == keys[1]).any()


def test_links_connect_all_similar_sets():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1000, 60)
    sets = [np.unique(np.concatenate([base[rng.random(60) < 0.93], rng.integers(0, 1000, 3)])).astype(np.uint64) for _ in range(40)]
    for sides in (None, [i % 2 == 0 for i in range(40)]):
        pairs = [(i, j) for i in range(40) for j in range(i) if (not sides or sides[i] != sides[j]) and 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))]
        links = near_dedup.links_within(list(range(40)), sets, sides, 80)
        assert {tuple(sorted(p)) for p in links} <= {tuple(sorted(p)) for p in pairs}

        def parts(edges):
            label = list(range(40))
            for a, b in edges:
                label = [label[a] if x == label[b] else x for x in label]
            return {frozenset(i for i in range(40) if label[i] == x) for x in label}

        assert parts(links) == parts(pairs)


@pytest.mark.parametrize("copies", [40, 160])
def test_large_groups_are_linked_across_blocks(spark, monkeypatch, copies):
    """Chains of texts that drift apart, in one group: neighbours are similar, the ends are not."""
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 600)
    rng = random.Random(copies)
    own, texts = sentence(rng, 100).split(), []
    for i in range(copies):
        if i % 4 == 0:
            own[rng.randrange(100)] = f"new{i}"
        texts.append(" ".join([*own[:50], f"own{i}", *own[50:]]))
    texts.append(sentence(rng, 100))
    sets = [{tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for t in texts]
    want = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if want[i] != want[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((want[i], want[j]))
                want = [low if x == high else x for x in want]
    order = list(range(len(texts)))
    rng.shuffle(order)
    members = spark.createDataFrame([(0, i, len(sets[i])) for i in order], "component long, node long, n_shingles long")
    found = near_dedup.confirmed_links(members, spark.createDataFrame(list(enumerate(texts)), "node long, text string"), 5, 80)
    got = dict(rows(connected_components(found), "node", "component"))
    assert [got.get(i, i) for i in range(len(texts))] == want


def test_small_groups_share_a_task_but_no_links(spark):
    """Four equal texts in two groups: each group is linked for itself, both by one call."""
    text = "one two three four five six seven eight"
    pairs = [(0, group, 2 * group + i, None, None, False) for i in range(2) for group in range(2)]
    pairs = spark.createDataFrame(pairs, "task long, component long, node long, part long, side boolean, several boolean")
    texts = spark.createDataFrame([(i, text) for i in range(4)], "node long, text string")
    assert {tuple(sorted(link)) for link in rows(near_dedup._compared(pairs, texts, 5, 80), "a", "b")} == {(0, 1), (2, 3)}


def test_work_on_similar_sets_grows_with_their_number(monkeypatch):
    """Once sets are connected, their members are not looked at again."""
    looked_at = []
    plain = np.repeat
    monkeypatch.setattr(near_dedup.np, "repeat", lambda x, n: looked_at.append(int(np.sum(n))) or plain(x, n))
    base = np.arange(50, dtype=np.uint64)
    for count in (100, 1000):
        looked_at.clear()
        sets = [np.append(base, np.uint64(100 + i)) for i in range(count)]
        assert len(near_dedup.links_within(list(range(count)), sets, None, 80)) == count - 1
        assert sum(looked_at) <= 51 * count


def test_components(spark):
    edges = [(i, i + 1) for i in range(30)] + [(50, 60), (60, 50), (70, 70), (None, 3)] + [(100, i) for i in range(101, 120)]
    got = dict(rows(connected_components(spark.createDataFrame(edges, "a long, b long")), "node", "component"))
    assert got == {**{i: 0 for i in range(31)}, 50: 50, 60: 50, **{i: 100 for i in range(100, 120)}}


def test_filter_of_ids_passes_all_members(spark):
    ids = spark.range(0, 3000, 3).toDF("id")
    passed = {i for (i,) in rows(spark.range(3000).where(tables.may_be_in("id", ids)), "id")}
    assert passed >= set(range(0, 3000, 3)) and len(passed) < 1100
    assert {i for (i,) in rows(tables.without(spark.range(9), "id", ids), "id")} == {1, 2, 4, 5, 7, 8}


def test_lines(spark):
    rng = random.Random(5)
    base = ["".join(rng.choice("abc ") for _ in range(rng.choice([3, 19, 20, 21, 40]))) for _ in range(12)]
    lines = base + [b[:k] + c + b[k + d :] for b in base for k, c, d in ((0, "", 1), (5, "x", 1), (len(b), "é", 0), (len(b) - 1, "", 1))]
    texts = ["\n".join(rng.sample(lines, 6)) for _ in range(12)] + ["", None, "\n \n"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, base[0])], "doc_id long, text string")

    def near(a, b):
        if min(len(a), len(b)) < line_dedup.NEAR_CHARS and [c for c in a if c.isalnum()] != [c for c in b if c.isalnum()]:
            return False
        k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        return a[k + 1 :] == b[k + 1 :] or a[k + 1 :] == b[k:] or a[k:] == b[k + 1 :]

    places = [(i, n, x) for i, t in enumerate(texts) for n, x in enumerate((t or "").split("\n")) if x.strip()]
    want = {}
    for at, (i, n, x) in enumerate(places):
        first = next(((j, m) for j, m, y in places[:at] if near(x, y)), None)
        if first:
            want[i, n] = first
    dropped = line_dedup.repeated_lines(docs)
    assert {(i, n): (j, m) for i, n, j, m in rows(dropped, "doc_id", "line_no", "keep_doc_id", "keep_line_no")} == want
    left = dict(rows(line_dedup.without_lines(docs.where("doc_id = 11"), dropped), "doc_id", "text"))
    assert left[11].split("\n") == [x for n, x in enumerate(texts[11].split("\n")) if (11, n) not in want]


def test_passages(spark):
    rng = random.Random(8)
    shared = ". ".join(sentence(rng, 8) for _ in range(9)) + "."
    texts = [f"{sentence(rng, 12)}.\n{shared}", f"É {sentence(rng, 40)}. {shared}", sentence(rng, 60), None, "", sentence(rng, 4)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, shared)], "doc_id long, text string")
    found = rows(passage_dedup.repeated_passages(docs), "doc_id", "start", "stop", "keep_doc_id", "keep_start")
    assert found and {(r[0], r[3]) for r in found} == {(1, 0)}
    assert all(texts[1][a:b] in shared and texts[0][k:].startswith(texts[1][a:b]) for _, a, b, _, k in found)


def test_short_passages_inside_other_text(spark):
    rng = random.Random(5)
    quotes = [sentence(rng, 60) for _ in range(30)] + ["and " * 60] + [" ".join(f"{w}!" for w in sentence(rng, 60).split())]
    texts = [f"{sentence(rng, 30)} {quote} {sentence(rng, 30)}" for quote in quotes * 2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = set(rows(passage_dedup.repeated_passages(docs), "doc_id", "keep_doc_id"))
    pairs = {(i + len(quotes), i) for i in range(len(quotes))}
    assert found <= pairs and len(found) >= len(pairs) - 2
    assert max(pairs) in found and max(pairs - {max(pairs)}) in found


def test_passages_reach_their_true_ends(spark):
    rng = random.Random(6)
    quotes = [sentence(rng, n) for n in [40] * 20 + [50] * 40 + [300] * 5]
    changed = [" ".join("other" if i % 45 == 30 else w for i, w in enumerate(q.split())) for q in quotes[60:]]
    texts = [f"{sentence(rng, 30)} a{i} {q} b{i} {sentence(rng, 30)}" for i, q in enumerate(quotes + quotes[:60] + changed)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {}
    for i, *row in rows(passage_dedup.repeated_passages(docs), "doc_id", "start", "stop", "keep_doc_id", "keep_start"):
        found.setdefault(i - len(quotes), []).append(row)
    assert set(found) >= set(range(20, 60)) and min(found) >= 20 and max(found) >= 60
    for i, own in found.items():
        text = texts[i + len(quotes)]
        assert i >= 60 or quotes[i] in [text[start:stop] for start, stop, _, _ in own]
        for start, _, keep, keep_start in own:  # the word before is not shared, or is in another row
            covered = any(a < start <= b + 1 for a, b, _, _ in own)
            assert keep == i and (covered or text[:start].split()[-1] != texts[keep][:keep_start].split()[-1])


def test_parts_do_not_depend_on_other_texts():
    rng = random.Random(8)
    texts = [sentence(rng, rng.randrange(90)).encode() for _ in range(200)] + [b"and " * 9, b"and so " * 9]
    assert passage_dedup._parts(texts) == [passage_dedup._parts([text])[0] for text in texts]


def test_words_around_borders_take_little_memory():
    rng = random.Random(9)
    texts = [f"É{i} {sentence(rng, rng.randrange(300))}" for i in range(500)]
    borders = [sorted(rng.sample(range(310), 10)) for _ in texts]
    arrays = pa.array(texts), pa.array(borders, pa.list_(pa.int32()))
    tracemalloc.start()
    found = passage_dedup._neighbours(*arrays)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30e6  # one Python object for each word would take nearly 60 MB
    for text, numbers, near in zip(texts[:40], borders, found[:40].to_pylist()):
        own = [(m.start(), m.end()) for m in re.finditer(r"\S+", text)]
        assert [n["border"] for n in near] == numbers
        for at, n in zip(numbers, near):
            assert [w["at"] for w in n["before"]] == [start for start, _ in own[max(at - 50, 0) : at][::-1]]
            assert [w["at"] for w in n["after"]] == [end for _, end in own[at : at + 50]]


def test_passages_are_searched_in_small_batches(spark, monkeypatch):
    spark.conf.unset(tables.BATCH_SETTING)  # stages of the pipeline leave their limit in the session
    limits, stored = [], passage_dedup.stored
    monkeypatch.setattr(passage_dedup, "stored", lambda *a: limits.append(spark.conf.get(tables.BATCH_SETTING, None)) or stored(*a))
    passage_dedup.repeated_passages(spark.createDataFrame([(1, "a b")], "doc_id long, text string"))
    assert set(limits) == {str(tables.BATCH_BYTES)} and spark.conf.get(tables.BATCH_SETTING, None) is None


def test_index_finds_all_places():
    rng = np.random.default_rng(2)
    for _ in range(60):
        text = rng.integers(1, rng.integers(2, 6), rng.integers(1, 40))
        phrase = rng.integers(1, 6, rng.integers(1, 5))
        index = FMIndex(text)
        low, high = index.ranges(phrase[None, :], np.array([len(phrase)]))
        places = [i for i in range(len(text) - len(phrase) + 1) if (text[i : i + len(phrase)] == phrase).all()]
        assert sorted(index.positions(np.arange(low[0], max(low[0], high[0]))).tolist()) == places


def test_quoted_items(spark, docs):
    texts = rows(docs.where("doc_id is not null and length(text) < 5000"), "text")
    items = [(i, t) for i, (t,) in enumerate(texts[:8])] + [(90, "w1"), (91, ""), (92, None), (None, "w2")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = {}
    for i, t in items:
        own = split(t)
        for k in range(max(1, len(own) - 12) if own and i is not None else 0):
            windows.setdefault(tuple(own[k : k + 13]), set()).add(i)
    want = []
    for doc_id, text in rows(docs, "doc_id", "text"):
        own, hit, found = split(text), set(), set()
        for window, ids in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit, found = hit | set(range(k, k + len(window))), found | ids
        want.append((doc_id, len(own), len(hit), sorted(found)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for options in ({}, {"pass_chars": 300}):
        got = decontaminate.with_quoted_items(docs.withColumn("quoted_0", docs.doc_id), benchmark, **options)
        assert got.where("quoted_0 <=> doc_id").count() == len(want)
        assert sorted(rows(got, "doc_id", "quoted.n_words", "quoted.n_hit", "quoted.items"), key=str) == sorted(want, key=str)


def test_mix_meets_targets(spark, docs):
    sized = docs.select("doc_id", "source", mixing.word_count(docs.text).alias("size"))
    rates = mixing.source_rates(sized, (3, 1, 2), 1.5, 2)
    taken = {}
    for source, size, copies in rows(mixing.with_copies(sized, rates, sized["size"]), "source", "size", "copies"):
        assert 0 <= copies <= 2
        taken[source] = taken.get(source, 0) + size * copies
    targets = {s: (w, t) for s, w, t in rows(rates, "source", "words", "target")}
    assert sum(t for _, t in targets.values()) == pytest.approx(1.5 * sum(w for w, _ in targets.values()))
    assert all(t <= 2 * w + 1e-6 and abs(taken[s] - t) <= 0.03 * t + 2 for s, (w, t) in targets.items())


def test_many_documents_of_one_size_are_ranked_in_parts(spark, monkeypatch):
    monkeypatch.setattr(mixing, "PART_DOCS", 100)
    docs = spark.range(3000).selectExpr("id doc_id", "if(id % 3 = 0, null, 'a') source", "if(id < 2990, 7L, id - 2985) size", "'kept' _note")
    rates = spark.createDataFrame([("a", 1.3), (None, 0.25)], "source string, rate double")
    found = mixing.with_copies(docs, rates, docs["size"])
    assert found.columns == ["doc_id", "source", "size", "_note", "copies"]
    taken = {s: n for s, n in rows(found.groupBy("source").agg({"copies": "sum"}), "source", "sum(copies)")}
    assert taken["a"] == pytest.approx(2600, abs=20) and taken[None] == pytest.approx(250, abs=20)
    assert {s: c for s, c in rows(found.groupBy("source").agg({"copies": "max"}), "source", "max(copies)")} == {"a": 2, None: 1}
    assert sorted(rows(found, "doc_id", "copies")) == sorted(rows(mixing.with_copies(docs.repartition(5), rates, docs["size"]), "doc_id", "copies"))


def test_rates_meet_targets_in_two_groupings(spark):
    cells = spark.createDataFrame([("a", "x", 10.0, 30.0, 20.0), ("a", "y", 20.0, 30.0, 25.0), ("b", "x", 15.0, 15.0, 20.0)], "g string, h string, words double, tg double, th double")
    found = rows(mixing.balanced_rates(cells, {"g": "tg", "h": "th"}), "g", "h", "words", "rate")
    assert sum(w * r for g, _, w, r in found if g == "a") == pytest.approx(30, rel=1e-3)
    assert sum(w * r for _, h, w, r in found if h == "x") == pytest.approx(20, rel=1e-3)


def test_quality_on_held_out_texts(spark):
    rng = random.Random(4)
    texts = [(i, (sentence(rng, 40) if i % 2 else " ".join(x.upper() + "!!" for x in sentence(rng, 40).split())), i % 2) for i in range(200)]
    docs = spark.createDataFrame(texts + [(900, None, 1), (901, "", 0)], "doc_id long, text string, label int")
    weights = quality.train(docs, docs.where("doc_id < 120").select("doc_id", "label"))
    scored = rows(docs.select("doc_id", "label", quality.quality_score("text", weights).alias("score")), "doc_id", "label", "score")
    assert np.mean([(s >= 0.5) == (y == 1) for i, y, s in scored if 120 <= i < 900]) > 0.95
    assert all(0 <= s <= 1 for _, _, s in scored)
    assert quality.train(docs, docs.where("false").select("doc_id", "label")).any() == np.False_


def test_language_on_held_out_texts(spark):
    common = {"en": "the of and with thing", "de": "der und nicht schön ein", "fr": "le été que dans vous", "es": "el niño que está los"}
    rng = random.Random(6)
    texts = [(i, " ".join(rng.choices(own.split(), k=12)), lang) for i, (lang, own) in enumerate(sorted(common.items()) * 40)]
    docs = spark.createDataFrame(texts + [(900, None, "en"), (901, "12 -- 3", None)], "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id < 100"))
    found = {i: (lang, *r) for i, lang, r in rows(docs.select("doc_id", "lang", language_id.language("text", model).alias("r")), "doc_id", "lang", "r")}
    assert np.mean([own[0] == own[1] for i, own in found.items() if 100 <= i < 900]) > 0.95
    assert found[900][1:] == found[901][1:] == ("und", 0.0)


def test_url_rules(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "ads.*/banner"), ("block", "shop.org")]
    want = {
        "https://A.Example.com/en/x?q#f": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://ads.site.net/banner1": ("ads.site.net", "/banner1", "ads.*/banner", "block"),
        "http://shop.org": ("shop.org", "", "shop.org", "block"),
        "http://x.net?u=http://a.com/": ("x.net", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in want] * 2, "url string, rule string")
    got = rows(url_rules.judge_urls(pages, rules), "url", "host", "path", "rule", "verdict")
    assert sorted(got, key=str) == sorted([(u, *w) for u, w in want.items()] * 2, key=str)


def test_the_first_of_equally_long_url_rules_decides(spark):
    pages = spark.createDataFrame([("http://a.com/bb/cc",)], "url string")
    for rules in ([("block", "a.com/bb"), ("allow", "*.com/bb")], [("allow", "*.com/bb"), ("block", "a.com/bb")]):
        assert url_rules.judge_urls(pages, rules).first().verdict == rules[0][0]


def test_numbers_are_no_letters(spark, docs):
    model = language_id.train(docs.selectExpr("doc_id", "text", "'en' lang"))
    assert model.predict("½ ² 12 _")[0] == "und" and model.predict("é")[0] == "en"


def test_preference_pairs(spark):
    chosen = [(1, True, 0, "user", "hi"), (1, True, 1, "assistant", "good"), (2, True, 0, "user", None)]
    rejected = [(1, False, 0, "user", "hi"), (1, False, 1, "assistant", "bad"), (1, False, 2, None, "so"), (None, False, 0, "user", "lost")]
    rejected.append(rejected[1])  # a repeated row is one turn
    turns = spark.createDataFrame(chosen + rejected, "pair_id long, is_chosen boolean, turn long, role string, text string")
    found = {r.pair_id: r for r in preference_format.preference_pairs(turns).collect()}
    assert found[1].prompt == "<|im_start|>user\nhi<|im_end|>\n" and found[1].shared_turns == 1
    assert found[1].chosen == "<|im_start|>assistant\ngood<|im_end|>\n"
    assert [found[1].rejected[s.start : s.stop] for s in found[1].rejected_spans] == ["bad<|im_end|>\n"]
    assert (found[2].prompt, found[2].rejected, found[2].shared_turns) == ("", "", 0) and set(found) == {1, 2}


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert exact_dedup.exact_duplicates(none).count() == near_dedup.near_duplicates(none).count() == 0
    assert line_dedup.repeated_lines(none).count() == passage_dedup.repeated_passages(none).count() == 0
    assert decontaminate.with_quoted_items(docs, none.selectExpr("doc_id item_id", "text")).where("quoted.n_hit > 0").count() == 0
    sized = none.selectExpr("doc_id", "source", "doc_id size")
    assert mixing.with_copies(sized, mixing.source_rates(sized, (1,), 1.5, 2), sized["size"]).count() == 0
    assert language_id.train(none.selectExpr("doc_id", "text", "source lang")).predict("text")[0] == "und"
