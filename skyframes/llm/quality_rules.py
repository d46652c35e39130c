"""Quality rules: text measures and a threshold table, all in one Spark projection."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframes.llm import tables

WHITE = " \t\n\x0b\f\r"
GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‹›„“”‚‘’…–—"
WINDOW = 5

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from had has have he her his in is it not of on or she that the this to was were "
    "which with you "
    "au aux avec ce ces dans de des du elle en est et il la le les mais ne pas par pour que qui sa se son sur un une "
    "als auch auf aus bei das dem den der des die ein eine einen er es für hat im ist mit nicht sich sie sind und von "
    "war wie zu "
    "al como con del el era fue las lo los más no para pero por se ser sin su sus una y"
).split()


class Rule(NamedTuple):
    """A measure that must lie within bounds; the ratio is ``part`` / ``whole``."""

    name: str
    part: str
    whole: str
    least: float | None
    most: float | None


RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, 20.0),
    Rule("symbols", "n_symbols", "n_words", None, 0.1),
    Rule("stop_words", "n_stop_words", "n_words", 0.06, None),
    Rule("repeated_lines", "n_dup_lines", "n_lines", None, 0.3),
)


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, also inside lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside five-word windows that occur twice or more.

    Windows are compared by a 64-bit hash. Only texts with a repeated hash are sorted to
    find where the repeats stand.
    """
    rest = lambda a, skip: F.slice(a, F.lit(skip + 1), F.greatest(F.size(a) - skip, F.lit(0)))
    pair = lambda a, b, skip: F.zip_with(F.slice(a, F.lit(1), F.greatest(F.size(b) - skip, F.lit(0))), rest(b, skip),
                                         lambda x, y: F.xxhash64(x, y))
    hashes = _bound(F.transform(words, lambda w: F.xxhash64(w)), lambda one: _bound(
        pair(one, one, 1), lambda two: _bound(pair(two, two, 2), lambda four: pair(four, one, 4))))

    def starts(order: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(order, k)["h"] == x["h"], F.lit(False))
        twice = F.filter(order, lambda x, k: same(x, k + 1) | (F.when(k > 0, same(x, k - 1)).otherwise(False)))
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    def covered(h: Column) -> Column:
        order = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        total = F.aggregate(
            _bound(order, starts), F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
            lambda a: a["n"])
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(total)

    return _bound(hashes, covered)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures that the rules use, as columns of one struct ``quality``.

    Null and blank texts have no words: every measure is 0. Whole texts are measured.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(value, F.lit(WHITE))
    split = docs.select(
        F.struct("*").alias("row"), F.regexp_count(value, F.lit(SYMBOLS)).alias("symbols"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP)).alias("words"),
        F.filter(F.split(value, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "").alias("lines"))
    words, lines = F.col("words"), F.col("lines")
    return split.select("row.*", F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.col("symbols").cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.size(F.filter(words, lambda w: F.btrim(F.lower(w), F.lit(PUNCTUATION)).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        _repeated_words(words).cast("long").alias("n_repeat_words")).alias("quality"))


def base_failed(m: str = "quality") -> Column:
    """Under 10 words, or over a fifth of the words in repeated five-word windows."""
    return (F.col(f"{m}.n_words") < 10) | (100 * F.col(f"{m}.n_repeat_words") > 20 * F.col(f"{m}.n_words"))


def passes(rules: tuple[Rule, ...] = RULES, m: str = "quality") -> Column:
    """The threshold table as one condition; a ratio over nothing breaks no rule."""
    ok = F.lit(True)
    for rule in rules:
        part, whole = F.col(f"{m}.{rule.part}"), F.col(f"{m}.{rule.whole}")
        if rule.least is not None:
            ok &= part >= rule.least * whole
        if rule.most is not None:
            ok &= part <= rule.most * whole
    return ok


def judge(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``quality`` (measures, ``base_failed`` and ``kept``) to every document."""
    return measure(docs, text).withColumn("quality", F.struct(
        "quality.*", base_failed().alias("base_failed"), (~base_failed() & passes(rules)).alias("kept")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = tables.read(spark, root, "documents").select("doc_id", "text")
    return judge(docs).select("doc_id", "quality.*")


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pipeline stage: drop the documents that a rule rejects."""
    return judge(docs.select(F.struct("*").alias("row"), "text")).where("quality.kept").select("row.*")
