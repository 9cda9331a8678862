"""Quality rules for documents: a table of thresholds, compiled into Spark columns.

A rule bounds one count of a text, alone or as a share of another count. Counts
and rules are expressions over the text's words and lines, so a whole table of
rules is a projection: no shuffle and no user function. Shares are compared as
whole numbers, without a division.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_BREAK = "[ \\t-\\r]+"
WORD_CHARACTER = "[^ \\t-\\r]"
SYMBOLS = "[#*$%&|<>]"
BULLETS = "^[ \\t]*[-*•‣◦]"
CUT_OFF = "(\\.\\.\\.|…)[ \\t\\r]*$"

#: Very common words of English, German, French and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "a", "in", "is", "that", "with", "for", "was", "be",
    "der", "die", "das", "und", "ist", "nicht", "ein", "eine", "mit", "von", "zu", "den",
    "le", "la", "les", "et", "est", "un", "une", "des", "du", "dans", "que", "pour",
    "el", "los", "las", "y", "es", "en", "de", "con", "por", "una", "del", "se",
]


@dataclass(frozen=True)
class Rule:
    """Texts fail with fewer than ``least`` or more than ``most`` of ``count``.

    With ``per``, the limits are percentages of that count.
    """

    name: str
    count: str
    per: str | None = None
    least: int | None = None
    most: int | None = None

    def fails(self) -> Column:
        value = F.col(self.count) * (100 if self.per else 1)
        unit = F.col(self.per) if self.per else F.lit(1)
        below = value < unit * self.least if self.least is not None else F.lit(False)
        above = value > unit * self.most if self.most is not None else F.lit(False)
        return below | above


#: Too short, or made of repetition.
BASE_RULES = [
    Rule("few words", "n_words", least=50),
    Rule("repeated words", "n_repeat_words", per="n_words", most=50),
]
#: Signs of menus, tables, code, word lists and boilerplate.
PROSE_RULES = [
    Rule("word length", "word_chars", per="n_words", least=200, most=1500),
    Rule("symbols", "n_symbols", per="n_words", most=10),
    Rule("stop words", "n_stop_words", per="n_words", least=1),
    Rule("repeated lines", "n_dup_lines", per="n_lines", most=50),
    Rule("cut lines", "n_cut_lines", per="n_lines", most=30),
    Rule("bullet lines", "n_bullet_lines", per="n_lines", most=90),
]


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _inside_repeated_runs(words: Column) -> Column:
    """Number of words inside a run of three words that occurs at least twice."""

    def runs(hashes: Column) -> Column:
        each = F.transform(hashes, lambda h, i: F.struct(F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("run"), i.alias("at")))
        return F.sort_array(F.slice(each, F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0))))

    def places(ordered: Column) -> Column:
        again = F.filter(ordered, lambda x, i: x["run"].eqNullSafe(F.get(ordered, i - 1)["run"]) | x["run"].eqNullSafe(F.get(ordered, i + 1)["run"]))
        return F.transform(again, lambda x: x["at"])

    def covered(at: Column) -> Column:
        return F.size(F.array_distinct(F.flatten(F.array(at, F.transform(at, lambda i: i + 1), F.transform(at, lambda i: i + 2)))))

    return _bound(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: _bound(runs(hashes), lambda ordered: _bound(places(ordered), covered)))


def text_counts(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key`` and the counts that rules can bound, for every row of ``documents``.

    Words are runs of characters other than blanks, tabs and line breaks; lines
    without a word don't count. n_repeat_words counts the words inside a run of
    three that the text holds at least twice, n_dup_lines the lines equal to an
    earlier one. A NULL, empty or blank text has 0 of everything.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            _inside_repeated_runs(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.isin(STOP_WORDS + [w.capitalize() for w in STOP_WORDS]))).alias("n_stop_words"),
        )

    def of_lines(lines: Column) -> Column:
        return F.struct(
            F.size(lines).alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
            F.size(F.filter(lines, lambda line: line.rlike(CUT_OFF))).alias("n_cut_lines"),
            F.size(F.filter(lines, lambda line: line.rlike(BULLETS))).alias("n_bullet_lines"),
        )

    words = F.filter(F.split(text, WORD_BREAK), lambda w: w != "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD_CHARACTER))
    symbols = F.regexp_count(text, F.lit(SYMBOLS))
    counted = documents.select(key, symbols.alias("n_symbols"), _bound(words, of_words).alias("w"), _bound(lines, of_lines).alias("l")).select(key, "n_symbols", "w.*", "l.*")
    return counted.select(key, *[F.col(name).cast("long").alias(name) for name in counted.columns[1:]])


def failing(rules: list[Rule]) -> Column:
    """True where at least one of ``rules`` fails, over the columns of :func:`text_counts`."""
    return reduce(Column.__or__, [rule.fails() for rule in rules], F.lit(False))


def apply_rules(documents: DataFrame, rules: list[Rule], key: str = "doc_id") -> DataFrame:
    """The counts of every row, ``failed`` with the names of the rules it breaks, and ``kept`` if there are none."""
    names = F.array_compact(F.array(*[F.when(rule.fails(), F.lit(rule.name)) for rule in rules]))
    return text_counts(documents, key).withColumn("failed", names).withColumn("kept", ~failing(rules))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document, by the base rules and those for prose."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    checked = apply_rules(documents, BASE_RULES + PROSE_RULES)
    return checked.select("doc_id", *counts, failing(BASE_RULES).alias("base_failed"), "kept", "failed")
