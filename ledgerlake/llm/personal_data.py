"""Places of personal data in texts: mail addresses, IP addresses, card numbers and phone numbers.

Fixed patterns give the base spans. They miss data that stands close together, as when a card number follows a
phone number, and disguised mail addresses. Narrower patterns propose further spans, and labelers vote on each proposal or
abstain: its format, lists of known codes, the words before it and the characters around it. How far each
labeler can be trusted is estimated from all votes by expectation-maximisation, without labelled data. The
resulting probabilities train the classifier that accepts or rejects the proposals. It judges by
the votes, their shape, their length and the word before them, so it also decides where labelers abstain.

All work on texts is done by Spark's own functions. The driver sees vote patterns and weights, whose number is fixed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored

KINDS = ["email", "ip", "card", "phone"]
_LOCAL = "[A-Za-z0-9._%+-]"
# A match starts at the first character that fits: after one that does not, or where the last match ended.
_LOCAL_PART = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_IN_RANGE = rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"
BASE_PATTERNS = [
    rf"{_LOCAL_PART}@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    r"[0-9](?:[\x20-]?[0-9])++",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]
_AT, _DOT = r"(?:@|\x20?[\[(]at[\])]\x20?)", r"(?:\.|\x20?[\[(]dot[\])]\x20?)"
PROPOSED_PATTERNS = [
    rf"{_LOCAL_PART}{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
    r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])",
    r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![0-9])",
    r"\+[0-9]{1,3}[\x20.-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:(?:[\x20-][0-9]{2,4}(?!\.?[0-9])){1,4}|(?:\.[0-9]{2,4}(?![0-9])){2,4})",
]
# What a text must have for a pattern to be tried.
_NEEDS = ["@|[\\[(]at[\\])]", r"[0-9]\.[0-9]", "[0-9][\\x20-]?[0-9]", r"\+[0-9]"]

# Known codes: top-level domains of mail addresses, reserved networks, first digits of card issuers, country calling codes.
KNOWN_DOMAIN = r"(?i)(?:com|net|org|edu|gov|info|io|eu|uk|de|fr|es|pl|it|nl|ca|us|jp)$"
RESERVED_NETWORK = r"^(?:0|10|127|192\.168|169\.254|22[4-9]|2[3-5][0-9])\."
CARD_ISSUER = r"^(?:4|5[1-5]|2[2-7]|3[4-7]|6[0245])"
CALLING_CODE = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})[^0-9]"
PERSONAL_WORDS = r"(?i)\b(?:e-?mail|mail|contact|write|call|phone|tel|mobile|fax|card|visa|mastercard|credit|debit|ip|address|client|host)\b"
OTHER_WORDS = r"(?i)\b(?:version|release|build|isbn|sku|part|serial|order|invoice|hash|token|password|key|id|section|chapter)\b"
CONTEXT = 40  # characters before a span in which words count
BLOCK = 200  # matches whose places are added up together

LABELERS, PATTERNS = 4, 3**4
LENGTHS, SHAPES, WORDS = 64, 64, 256  # buckets of a proposal's features
FEATURES = PATTERNS + LENGTHS + SHAPES + WORDS
EM_ROUNDS, TRUST = 50, (8.0, 2.0)  # before any vote a labeler counts as right in 8 of 10 cases

PLACES = "array<struct<start:int,end:int,kind:int>>"
PROPOSALS = "array<struct<start:int,end:int,kind:int,votes:int,features:array<int>>>"
SPANS = "array<struct<start:int,end:int,kind:int,value:string,before:string,after:string>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _matches(text: Column, kind: int, patterns: Sequence[str]) -> Column:
    """All matches, from left to right, with their places in characters and what stands around them."""
    pattern = patterns[kind]

    none = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def add(state: Column, step: Column) -> Column:
        start = state.at + F.length(step.piece)
        end = start + F.length(step.value)
        around = F.substring(step.piece, -CONTEXT, CONTEXT).alias("before"), F.substring(step.next, 1, 1).alias("after")
        found = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), step.value.alias("value"), *around)
        return F.struct(end.alias("at"), F.concat(state.found, F.array(found)).alias("found"))

    def join(state: Column, block: Column) -> Column:
        found = F.transform(block.found, lambda s: s.withField("start", s.start + state.at).withField("end", s.end + state.at))
        return F.struct((state.at + block.at).alias("at"), F.concat(state.found, found).alias("found"))

    def located(steps: Column) -> Column:
        # Places add up within blocks first, since every step copies the list of what was found before it.
        starts = F.sequence(F.lit(1), F.greatest(F.size(steps), F.lit(1)), F.lit(BLOCK))
        blocks = F.transform(starts, lambda first: F.aggregate(F.slice(steps, first, BLOCK), none, add))
        return F.aggregate(blocks, none, join, lambda state: state.found)

    def divided(pieces: Column) -> Column:
        values, after = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.slice(pieces, 2, F.size(pieces))
        steps = F.arrays_zip(pieces, values, after).cast("array<struct<piece:string,value:string,next:string>>")
        return _with(F.filter(steps, lambda step: step.value.isNotNull()), located)

    found = F.when(text.rlike(_NEEDS[kind]), _with(F.split(text, pattern, -1), divided))
    return F.coalesce(found, F.array().cast(SPANS))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    digits = _digits(value)
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def _fits(kind: int, value: Column) -> Column:
    """Whether a match keeps the numeric rules of its kind."""
    return [F.lit(True), value.rlike(_IN_RANGE), _is_card(value), F.length(_digits(value)).between(10, 15)][kind]


def _chosen(kind: Column, options: Sequence[Column]) -> Column:
    chosen = F.when(kind == 0, options[0])
    for number, option in enumerate(options[1:], 1):
        chosen = chosen.when(kind == number, option)
    return chosen


def _votes(span: Column) -> Column:
    """The labelers' votes as one number in base 3: 0 no, 1 yes, 2 abstains."""
    value, unsure = span.value, F.lit(None).cast("boolean")
    form = _chosen(span.kind, [F.when(value.contains("@"), True).otherwise(unsure), *(_fits(k, value) for k in (1, 2, 3))])
    known = F.when(value.rlike(KNOWN_DOMAIN), True).otherwise(unsure)
    listed = _chosen(span.kind, [known, ~value.rlike(RESERVED_NETWORK), value.rlike(CARD_ISSUER), value.rlike(CALLING_CODE)])
    words = F.when(span.before.rlike(OTHER_WORDS), False).when(span.before.rlike(PERSONAL_WORDS), True).otherwise(unsure)
    free = ~(span.before.rlike(r"[\p{L}\p{N}=#/_]$") | span.after.rlike(r"^[\p{L}\p{N}=#/_]"))
    number = F.lit(0)
    for vote in (form, listed, words, free):
        number = number * 3 + F.coalesce(vote.cast("int"), F.lit(2))
    return number


def _features(span: Column, votes: Column) -> Column:
    """The numbers of a proposal's features: the votes on it, its length, its shape and the word before it."""
    shape = F.regexp_replace(F.regexp_replace(span.value, "[0-9]", "9"), "[A-Za-z]+", "a")
    word = F.lower(F.regexp_extract(span.before, r"(\p{L}+)[^\p{L}]*$", 1))
    own = [
        votes,
        F.least(F.length(span.value), F.lit(LENGTHS - 1)) + PATTERNS,
        F.pmod(F.xxhash64(shape), F.lit(SHAPES)).cast("int") + PATTERNS + LENGTHS,
        F.pmod(F.xxhash64(word), F.lit(WORDS)).cast("int") + PATTERNS + LENGTHS + SHAPES,
    ]
    return F.array(*(number + span.kind * FEATURES for number in own))


def reliabilities(counts: dict[tuple[int, int], int]) -> dict[tuple[int, int], float]:
    """The probability that a proposal is personal data, by kind and vote pattern, from the number of each.

    Expectation-maximisation: given the truth, labelers vote independently. Each kind has its own share of
    personal data and its own reliability of every labeler.
    """
    votes = {pattern: [pattern // 3**place % 3 for place in reversed(range(LABELERS))] for _, pattern in counts}
    found = {}
    for kind in range(len(KINDS)):
        own = {pattern: n for (k, pattern), n in counts.items() if k == kind}
        share, right = 0.5, [[TRUST[0] / sum(TRUST)] * 2 for _ in range(LABELERS)]
        chance = dict.fromkeys(own, 0.5)
        for _ in range(EM_ROUNDS):
            for pattern in own:
                odds = math.log(share / (1 - share))
                for (if_not, if_so), vote in zip(right, votes[pattern]):
                    if vote < 2:
                        odds += math.log(if_so / (1 - if_not)) if vote else math.log((1 - if_so) / if_not)
                chance[pattern] = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
            share = (1 + sum(n * chance[p] for p, n in own.items())) / (2 + sum(own.values()))
            for place in range(LABELERS):
                for truth in (0, 1):
                    weight = {p: n * (chance[p] if truth else 1 - chance[p]) for p, n in own.items() if votes[p][place] < 2}
                    agreed = sum(w for p, w in weight.items() if votes[p][place] == truth)
                    right[place][truth] = (agreed + TRUST[0]) / (sum(weight.values()) + sum(TRUST))
        found |= {(kind, pattern): chance[pattern] for pattern in own}
    return found


def _places(spans: Column) -> Column:
    """Only the places of ``spans``, by start, then kind."""
    by_start = F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end")))
    return F.transform(F.array_sort(by_start), lambda s: F.struct(s.start, s.end, s.kind)).cast(PLACES)


def _trained(proposals: DataFrame) -> tuple[list[float], list[float]]:
    """Log odds of personal data by kind, and what each feature adds to them."""
    counts = {(r.kind, r.votes): r["count"] for r in proposals.groupBy("kind", "votes").count().collect()}  # 4 * 81 at most
    chances = [0.0] * (len(KINDS) * PATTERNS)
    for (kind, votes), chance in reliabilities(counts).items():
        chances[kind * PATTERNS + votes] = chance
    judged = proposals.select("kind", "features", F.lit(chances)[F.col("kind") * PATTERNS + F.col("votes")].alias("chance"))
    yes, no = F.sum("chance").alias("yes"), F.sum(1 - F.col("chance")).alias("no")
    totals = {r.kind: (r.yes + 1, r.no + 1) for r in judged.groupBy("kind").agg(yes, no).collect()}
    weights = [0.0] * (len(KINDS) * FEATURES)
    features = judged.select(F.explode("features").alias("feature"), "chance").groupBy("feature").agg(yes, no)
    for r in features.collect():  # one for each bucket at most
        all_yes, all_no = totals[r.feature // FEATURES]
        # Features seen rarely say little: a pseudo-observation divided like the kind as a whole.
        weights[r.feature] = math.log((r.yes / all_yes + 1 / (all_yes + all_no)) / (r.no / all_no + 1 / (all_yes + all_no)))
    priors = [math.log(yes / no) for yes, no in (totals.get(kind, (1, 1)) for kind in range(len(KINDS)))]
    return priors, weights


def personal_data(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``base`` and ``spans`` of every row: arrays of (start, end, kind) by start, then kind.

    Places count characters from 0, ends are exclusive, and kinds count from 0 in the order of ``KINDS``. ``base`` has what the fixed
    patterns find: matches of one kind from left to right without overlap, of which addresses with a part above 255, card numbers that are not
    14 to 19 digits with a valid check digit and phone numbers that are not 10 to 15 digits are dropped. ``spans`` adds the accepted
    proposals that overlap no base span. Null and empty texts have none. Repeated rows each get their result, and all count in training.
    """
    text_ = F.coalesce(F.col(text), F.lit(""))

    def kept(kind: int) -> Column:
        return F.filter(_matches(text_, kind, BASE_PATTERNS), lambda span: _fits(kind, span.value))

    def judged(span: Column) -> Column:
        return _with(_votes(span), lambda votes: F.struct(span.start, span.end, span.kind, votes, _features(span, votes)))

    base = _places(F.concat(*(kept(kind) for kind in range(len(KINDS)))))
    proposed = F.transform(F.concat(*(_matches(text_, kind, PROPOSED_PATTERNS) for kind in range(len(KINDS)))), judged)
    found = stored(docs.select(key, base.alias("base"), proposed.cast(PROPOSALS).alias("proposed")), "personal_data")
    priors, weights = _trained(found.select(F.inline("proposed")))

    def accepted(span: Column) -> Column:
        odds = F.aggregate(span.features, F.lit(priors)[span.kind], lambda odds, feature: odds + F.lit(weights)[feature])
        return (odds > 0) & ~F.exists("base", lambda own: (own.start < span.end) & (span.start < own.end))

    added = F.transform(F.filter("proposed", accepted), lambda s: F.struct(s.start, s.end, s.kind)).cast(PLACES)
    return found.select(key, "base", _places(F.concat("base", added)).alias("spans"))


def as_text(spans: Column) -> Column:
    """Places as ``kind:start:end``, joined by commas."""
    names = F.lit(KINDS)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s.kind], s.start.cast("string"), s.end.cast("string"))), ",")
