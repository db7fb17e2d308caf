"""Mixing sources to target weights by repeating and leaving out whole documents."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from chatlens.llm.numbering import bucket_count
from chatlens.session import store
from chatlens.sources.tables import read_table

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
SEED = 17
FAN_IN = 1000
UNIT = "source string, doc_id long, size long, n_rows long, copies long, chance double, node long"


def count_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Size and target of every source, from rows of (source, size).

    Sources sorted by name, null last, weigh 5, 2, 1 and so on again. They share
    ``TOTAL_SHARE`` of all sizes by weight, but none gets over ``MAX_REPEATS`` times its
    own size; what it leaves is shared among the others. One level holds for all sources
    below their limit: the highest that results from filling up the sources one by one,
    in the order in which a rising level reaches their limits. One row per source is sorted.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(by_name) - 1) % len(WEIGHTS))
    limit = MAX_REPEATS * F.col("source_size")
    filling = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(W.unboundedPreceding, -1)
    everything = W.partitionBy()
    level = ((TOTAL_SHARE * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    return (sources.withColumn("weight", weight).withColumn("limit", limit).withColumn("level", level)
            .select("source", "source_size", F.least(
                F.col("limit").cast("double"), F.max("level").over(everything) * F.col("weight")).alias("target")))


def _settle(units: list[dict], rng: random.Random, last: bool) -> None:
    """Round the chances of ``units`` to 0 or 1, leaving at most one open unless ``last``.

    Two open units at a time trade words, in a random direction whose odds keep every
    unit's expected copies, until one of them is settled. The number of words that the
    group takes does not change.
    """
    held = None
    for unit in units:
        if not unit["chance"]:
            continue
        if held is None:
            held = unit
            continue
        a, b = (u["size"] * u["n_rows"] for u in (unit, held))
        to_unit = min((1 - unit["chance"]) * a, held["chance"] * b)
        to_held = min(unit["chance"] * a, (1 - held["chance"]) * b)
        give, take, moved, size, other = (
            (held, unit, to_unit, a, b) if rng.random() * (to_unit + to_held) < to_held
            else (unit, held, to_held, b, a))
        filled, emptied = (1 - take["chance"]) * size <= moved, give["chance"] * other <= moved
        take["chance"] += moved / size
        give["chance"] -= moved / other
        if filled:
            take["copies"], take["chance"] = take["copies"] + 1, 0.0
        if emptied:
            give["chance"] = 0.0
        held = next((u for u in (take, give) if u["chance"]), None)
    if held and last:
        missing = held["chance"] * held["size"] * held["n_rows"]
        if rng.random() < held["chance"]:
            held["copies"] += 1
            missing -= held["size"] * held["n_rows"]
        held["chance"] = 0.0
        _close_gap(units, missing)


def _close_gap(units: list[dict], missing: float) -> None:
    """Add or drop single copies, the best fit first, as long as that brings the group nearer to its target."""
    while True:
        step = 1 if missing > 0 else -1
        able = [u for u in units if u["size"] and 0 <= u["copies"] + step <= MAX_REPEATS]
        best = min(able, key=lambda u: abs(abs(missing) - u["size"] * u["n_rows"]), default=None)
        if best is None or best["size"] * best["n_rows"] >= 2 * abs(missing):
            return
        best["copies"] += step
        missing -= step * best["size"] * best["n_rows"]


def choose_copies(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """How often each document is taken so that every source comes near its target.

    ``docs`` needs doc_id, source and size. Returns a row for each different one with
    n_rows (how many rows are equal in these; they are all taken equally often), copies,
    source_size and target. A document is taken at most ``MAX_REPEATS`` times. Groups of
    bounded size are settled on their own; what one leaves open is settled with the rest
    of up to ``FAN_IN`` other groups, level by level, until each source has one group.
    The last group adds or drops short documents to make up for its last, half taken one,
    so a source's words miss its target by less than one document. Documents without
    words are not taken. The same rows and seed give the same choice.
    """
    units = store(docs.groupBy("source", "doc_id", "size").agg(F.count("*").alias("n_rows")), "units")
    targets = store(source_targets(units.select("source", (F.col("size") * F.col("n_rows")).alias("size"))),
                    "targets")
    named = targets.withColumnRenamed("source", "_source")
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    groups = bucket_count(units.count())
    level = (units.join(named, F.col("source").eqNullSafe(F.col("_source")))
             .select("source", "doc_id", "size", "n_rows", F.floor(rate).alias("copies"),
                     (rate - F.floor(rate)).alias("chance"),
                     F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(groups)).alias("node")))

    def settle_group(last: bool):
        def settled(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values(["size", "doc_id", "n_rows"], ascending=False)
            units = group.to_dict("records")
            _settle(units, random.Random(repr((seed, groups, *key))), last)
            return pd.DataFrame(units, columns=group.columns)
        return settled

    settled = None
    while True:
        done = store(level.groupBy("source", "node").applyInPandas(settle_group(groups == 1), UNIT), "settled")
        closed = done.where("chance = 0")
        settled = closed if settled is None else settled.unionByName(closed)
        if groups == 1:
            break
        groups = -(-groups // FAN_IN)
        level = done.where("chance > 0").withColumn("node", F.expr(f"node div {FAN_IN}"))
    return (settled.drop("chance", "node").join(named, F.col("source").eqNullSafe(F.col("_source")))
            .drop("_source"))


def mix_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The mixture itself: every row of ``docs`` as often as it is taken, with all its columns."""
    copies = choose_copies(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), seed)
    # The document is one column beside the choice, so that no names clash.
    rows = docs.select(F.struct("*").alias("row"), count_words(F.col("text")).alias("n_words"))
    same = (F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & F.col("row.source").eqNullSafe(F.col("source"))
            & (F.col("n_words") == F.col("size")))
    return (rows.join(copies.where("copies > 0"), same)
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("row.*"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mixture takes, with its source's target."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", "source", count_words(F.col("text")).alias("size"))
    return (choose_copies(docs).withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("n_rows").cast("int"))))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                    "source"))
