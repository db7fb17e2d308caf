"""Words grouped with their spelling variants."""

from __future__ import annotations

import string
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.session import store

WORD = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT = 5, 3
# A word's form is at least so many times as frequent.
FORM_RATIO = 2
# One replaced letter takes one out of a word's letters and puts one in.
MAX_CHANGES = 2
PARTS = 4


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) for all runs of letters in the whole texts, with A to Z lower-cased."""
    run = F.col("run")
    small = F.when(F.octet_length(run) == F.length(run), F.lower(run)).otherwise(
        F.translate(run, string.ascii_uppercase, string.ascii_lowercase))
    return (docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("run"))
            .where(F.length("run") >= min_length)
            .groupBy(small.alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def _in_parts(stay: tuple[int, ...]) -> Column:
    return F.filter("_dealt", lambda m: m.part.isin(*stay))


def with_signatures(words: DataFrame) -> DataFrame:
    """Add ``signature``, one row for each: of two words that a single edit separates, one is equal.

    A word's letters, each with its count so far ("e" and a second "e" differ), are a
    set. An edit changes at most ``MAX_CHANGES`` of its members. These are dealt to
    ``PARTS`` parts by hash, so all but two parts stay equal, and every choice of
    parts that may stay is one signature. An edit also leaves the first or the second
    half of the word alone. That half, and the length of the shorter word, are in the
    signature, so words that merely use the same letters seldom meet.
    """
    word, letters = F.col("word"), F.col("_letters")
    members = F.transform(letters, lambda c, i: F.concat(c, (i - F.array_position(letters, c)).cast("string")))
    dealt = F.transform("_members", lambda m: F.struct(F.pmod(F.xxhash64(m), F.lit(PARTS)).alias("part"), m.alias("m")))
    choices = [F.xxhash64(F.lit(i), _in_parts(stay))
               for i, stay in enumerate(combinations(range(PARTS), PARTS - MAX_CHANGES))]
    sides = []
    for shorter in (F.length("word"), F.length("word") - 1):
        half = F.floor(shorter / 2).cast("int")
        sides += [F.xxhash64(shorter, F.lit(1), F.left(word, half)),
                  F.xxhash64(shorter, F.lit(2), F.right(word, shorter - half))]
    return (words.withColumn("_letters", F.array_sort(F.split("word", "")))
            .withColumn("_members", members).withColumn("_dealt", dealt)
            .withColumn("_choice", F.explode(F.array(*choices))).withColumn("_side", F.explode(F.array(*sides)))
            .select(*words.columns, F.xxhash64("_choice", "_side").alias("signature")))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``words`` (word, n), each once, that one inserted, deleted or replaced letter separates.

    ``a`` and ``b`` are structs of word and n. Words meet where they share a signature
    and are then compared. There are many signatures to a word, which Spark's estimate of
    their size leaves out; the hint keeps it from sending them all to the driver.
    """
    signed = with_signatures(words).select("signature", F.struct("word", "n").alias("a"))
    others = signed.select("signature", F.col("a").alias("b"))
    return (signed.join(others.hint("merge"), "signature").where("a.word < b.word")
            .where(F.levenshtein(F.col("a.word"), F.col("b.word"), 1) == 1).select("a", "b").distinct())


def follow_forms(words: DataFrame) -> DataFrame:
    """Add root: the last word reached from each word over column ``form``, or the word itself.

    Every pass doubles the steps taken, so passes grow with the logarithm of the longest chain.
    Stored words are small files but many rows, hence the hint against a broadcast.
    """
    reached = store(words.withColumn("root", F.coalesce("form", "word")), "roots")
    while True:
        steps = reached.where("form is not null").select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = store(reached.join(steps.hint("merge"), "root", "left").withColumn("moved", F.col("next").isNotNull())
                        .withColumn("root", F.coalesce("next", "root")).drop("next"), "roots")
        if reached.where("moved").isEmpty():
            return reached.drop("moved")
        reached = reached.drop("moved")


def group_spellings(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                    ratio: int = FORM_RATIO) -> DataFrame:
    """Each frequent word of the texts with the more frequent word that it is a variant of.

    Returns word, n (its count), n_near (words one edit away), form (the most frequent
    of these, the first in code-point order if several are, given that it is ``ratio``
    times as frequent), form_n and root (the form's form and so on). ``form`` is null
    for a word that is no variant. Null and empty texts have no words.
    """
    words = store(count_words(docs, min_length, min_count), "words")
    pairs = near_words(words)
    near = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    best = (near.groupBy(F.col("a.word").alias("word"))
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("b.n")).alias("less"), F.col("b.word").alias(
                "word"))).alias("best")))
    form_n = -F.col("best.less")
    is_variant = form_n >= ratio * F.col("n")
    formed = words.join(best.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_variant, F.col("best.word")).alias("form"),
        F.when(is_variant, form_n).alias("form_n"))
    return follow_forms(formed)
