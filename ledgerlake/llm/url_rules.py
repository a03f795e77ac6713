"""Allow and block pages by rules on their urls, fetched through the rarest word of each rule.

A rule such as ``example.com/en/`` fits its host, all subdomains, and the paths that begin with its
path; ``*`` stands for any characters. Every rule is filed under that of its words which is rarest in the
urls at hand. A url's words fetch the rules filed under them, and only these are matched as regular expressions.
Only built-in DataFrame functions run on the data.
"""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that separate the words of a url.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, ascii_uppercase, ascii_lowercase)


def path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _pattern(rule: str) -> str:
    """A regular expression for host and path together."""
    own_host, slash, own_path = rule.partition("/")
    start = "[^/]*".join(map(re.escape, own_host.split("*")))
    rest = "/" + ".*".join(map(re.escape, own_path.split("*"))) if slash else "(?:/.*)?$"
    return rf"(?s)^(?:[^/]*\.)?{start}{rest}"


def _words(rule: str) -> list[str]:
    """The words that every url has which the rule fits: those with a separator, and no ``*``, on either side."""
    word = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
    whole = rule if "/" in rule else f"{rule}/"
    return re.findall(rf"(?<!{word})(?<!\*)({word}+)(?!{word})(?=[^*])", whole)


def _url_words(urls: DataFrame) -> DataFrame:
    return urls.select("address", F.explode(F.array_distinct(F.split("address", SEPARATORS))).alias("word"))


def _rule_table(urls: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """word, place, rule, verdict, pattern: one row for each word of each rule; ``place`` is the rule's in the list."""
    missing = [rule for _, rule in rules if not _words(rule)]
    if missing:
        raise ValueError(f"rules without a whole word: {missing}")
    names = ("word", "place", "rule", "verdict", "pattern")
    values = [(w, place, rule, verdict, _pattern(rule)) for place, (verdict, rule) in enumerate(rules) for w in _words(rule)]
    rows = [F.struct(*[F.lit(x).alias(n) for n, x in zip(names, row)]) for row in values]
    return urls.sparkSession.range(1).select(F.inline(F.array(*rows)))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], otherwise: str = "allow") -> DataFrame:
    """``pages`` (url, ...) with host, path, rule and verdict.

    ``rules`` are pairs of a verdict and a rule. The longest rule that fits decides, then the first in order;
    without one, ``rule`` is null and the verdict ``otherwise``. That holds for urls that are null or have
    no ``://``, too. Columns of ``pages`` with the names of the new ones are replaced.
    """
    named = pages.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    if not rules:
        return named.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    urls = named.select(F.concat("host", "path").alias("address")).where("address <> ''").distinct()
    table = _rule_table(urls, rules)
    counts = _url_words(urls).join(table.select("word").distinct(), "word").groupBy("word").agg(F.count("*").alias("urls"))
    rarity = F.struct(F.coalesce("urls", F.lit(0)), "word")
    filed = table.join(counts, "word", "left").groupBy("place", "rule", "verdict", "pattern").agg(F.min_by("word", rarity).alias("word"))
    fitting = _url_words(urls).join(filed, "word").where(F.expr("address rlike pattern"))
    order = F.struct(F.char_length("rule"), -F.col("place"), "rule", "verdict")
    decided = fitting.groupBy("address").agg(F.max(order).alias("_rule"))
    found = named.drop("rule", "verdict").withColumn("_address", F.concat("host", "path")).join(decided, F.col("_address") == F.col("address"), "left")
    columns = {"rule": F.col("_rule.rule"), "verdict": F.coalesce("_rule.verdict", F.lit(otherwise))}
    return found.withColumns(columns).drop("_rule", "_address", "address")
