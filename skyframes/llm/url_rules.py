"""URL filters: pattern rules found through their rarest literal token.

Each rule is filed under one token that every URL it fits must contain: the one that the
fewest rules contain. The tokens of a URL fetch the rules filed under them, by a join, and
only those run their regular expression. All steps are built-in Spark functions.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframes.llm import tables

NO_TOKEN = r"[^a-z0-9]+"


class UrlRule(NamedTuple):
    """A verdict with the pattern it needs in host and path, and tokens that the pattern implies."""

    verdict: str
    name: str
    pattern: str
    tokens: tuple[str, ...]
    listed: bool


def site(verdict: str, name: str) -> UrlRule:
    """A rule for a host, its subdomains and the paths under a prefix, written ``host/path``."""
    host, slash, path = name.partition("/")
    tokens = re.split(NO_TOKEN, name.lower())
    if re.search(r"[A-Za-z0-9]$", name):
        tokens = tokens[:-1]  # the last one may go on in the URL
    return UrlRule(verdict, name, rf"^([^/]*\.)?{re.escape(host + slash + path)}", tuple(filter(None, tokens)), True)


def topic(verdict: str, word: str) -> UrlRule:
    """A rule for URLs with the word standing alone in host or path, for URLs that no site rule names."""
    return UrlRule(verdict, word, rf"(?i)(^|[^a-z0-9]){re.escape(word)}([^a-z0-9]|$)", (word,), False)


SITES = (site("allow", "org/"), site("block", "example.org/es/"), site("block", "example.org/en/1"),
         site("allow", "com/fr/"), site("block", "com/de/"))
# Words that name adult, gambling and piracy sites.
TOPICS = tuple(topic("block", w) for w in "porn xxx casino poker betting torrent warez viagra".split())


def split_url(url: str = "url") -> list:
    """Host (A-Z lower-cased) and path; both empty without ``://`` or for a null URL."""
    rest = F.coalesce(F.get(F.split(F.col(url), "://", 2), F.lit(1)), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return [host.alias("host"), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path")]


def rule_index(spark: SparkSession, rules: tuple[UrlRule, ...]) -> DataFrame:
    """One row per rule with the token it is filed under."""
    used = Counter(t for rule in rules for t in set(rule.tokens))
    rows = [F.struct(F.lit(min(r.tokens, key=lambda t: (used[t], -len(t), t))).alias("token"),
                     F.lit(r.verdict).alias("verdict"), F.lit(r.name).alias("name"), F.lit(r.pattern).alias("pattern"),
                     F.lit(r.listed).alias("listed")) for r in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(urls: DataFrame, rules: tuple[UrlRule, ...] = SITES + TOPICS, default: str = "allow") -> DataFrame:
    """One row per distinct (host, path) with a fitting rule: the longest site rule, else the longest topic.

    ``urls`` has host and path. Every rule must imply a token. Repeated addresses are judged once.
    """
    address = F.concat("host", "path")
    asked = urls.select("host", "path").distinct().select(
        "host", "path", F.explode(F.array_distinct(F.split(F.lower(address), NO_TOKEN))).alias("token"))
    fits = asked.join(rule_index(urls.sparkSession, rules), "token").where(F.rlike(address, F.col("pattern")))
    best = F.max(F.struct("listed", F.length("name").alias("length"), "name", "verdict"))
    return fits.groupBy("host", "path").agg(best.alias("best")).select(
        "host", "path", F.when(F.col("best.listed"), F.col("best.name")).alias("rule"), F.col("best.verdict").alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, fitting site rule and verdict of every page's URL."""
    pages = tables.read(spark, root, "pages").select("page_id", *split_url())
    return pages.join(judge_urls(pages), ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
