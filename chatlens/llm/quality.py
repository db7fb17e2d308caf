"""Quality rules for web text: one table of thresholds, one Spark expression."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on",
    "or", "that", "the", "this", "to", "was", "with",
    "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "für", "ist", "mit", "nicht",
    "sich", "und", "von", "zu",
    "dans", "de", "du", "elle", "en", "est", "et", "il", "la", "le", "les", "pas", "pour", "que",
    "qui", "sur", "un", "une",
    "como", "con", "del", "el", "los", "las", "no", "para", "por", "se", "su", "una", "y",
)


class Rule(NamedTuple):
    """A text passes while ``count / per`` lies between ``low`` and ``high``."""

    count: str
    per: str
    low: float
    high: float


RULES = (
    Rule("word_chars", "n_words", 2, 12),
    Rule("n_symbols", "n_words", 0, 0.1),
    Rule("n_stop_words", "n_words", 0.02, 1),
    Rule("n_echo_words", "n_words", 0, 0.2),
    Rule("n_dup_lines", "n_lines", 0, 0.5),
)
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _covered(places: Column) -> Column:
    """Words that lie in a window starting at one of ``places`` (rising)."""
    steps = F.transform(places, lambda at, i: F.least(
        F.lit(WINDOW_WORDS), F.coalesce(F.get(places, i + 1) - at, F.lit(WINDOW_WORDS))))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def _repeat_words(words: Column) -> Column:
    """Words in 8-word windows that occur at least twice in the text.

    Windows are compared by hash. Only a text that has equal ones is sorted to find them.
    """
    starts = F.when(F.size(words) > WINDOW_WORDS,
                    F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS))
    windows = F.transform(starts, lambda at: F.xxhash64(
        *[F.get(words, at + i) for i in range(WINDOW_WORDS)]))

    def repeated(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
        places = _with(ordered, lambda o: F.transform(
            F.filter(o, lambda x, i: (x.h == F.get(o, i - 1).h).eqNullSafe(True)
                     | (x.h == F.get(o, i + 1).h).eqNullSafe(True)), lambda x: x.at))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes),
                      _with(F.sort_array(places), _covered))

    return F.coalesce(_with(windows, repeated), F.lit(0))


def measure(text: Column) -> Column:
    """Counts of one text as a struct: words, characters in words, symbols, lines and so on.

    Words are runs of anything but ASCII white space. A null text has no words.
    n_echo_words counts words that equal the word before them.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")

    def without(chars: str) -> Column:
        return F.length(F.translate(text, chars, ""))

    return _with(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        without(WHITE_SPACE).cast("long").alias("word_chars"),
        (F.length(text) - without(SYMBOLS)).cast("long").alias("n_symbols"),
        _repeat_words(w).cast("long").alias("n_repeat_words"),
        F.size(F.filter(w, lambda x: F.lower(x).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size(F.filter(w, lambda x, i: x == F.get(w, i - 1))).cast("long").alias("n_echo_words"),
        _with(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("lines")))


def base_failed(m: Column) -> Column:
    """Too short, or too much of the text repeats itself."""
    return (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEAT_PERCENT * m.n_words)


def passes(m: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether measured text meets the base rules and every row of the threshold table."""
    def value(name: str) -> Column:
        return m.lines[name] if name in ("n_lines", "n_dup_lines") else m[name]

    checks = [value(r.count).between(r.low * value(r.per), r.high * value(r.per)) for r in rules]
    return reduce(Column.__and__, checks, ~base_failed(m))


def keep_good_text(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns."""
    return docs.where(_with(measure(F.col("text")), lambda m: passes(m, rules)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    m = F.col("m")
    return (read_table(spark, root, "documents").select("doc_id", measure(F.col("text")).alias("m"))
            .select("doc_id", m.n_words, m.word_chars, m.n_symbols, m.lines.n_dup_lines,
                    m.n_repeat_words, base_failed(m).alias("base_failed"), passes(m).alias("kept"),
                    m.n_stop_words, m.lines.n_lines)
            .toDF("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                  "base_failed", "kept", "n_stop_words", "n_lines"))
