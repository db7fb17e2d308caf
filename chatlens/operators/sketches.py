"""Latency percentiles of any period from counts that add up.

Percentiles of minutes can't be combined into those of an hour. Counts can: every
latency falls into a bin, whose edges grow by a constant factor, and the counts of an
hour are the sums of its minutes' counts. A percentile read from them is off by at most
``error`` of its value, for any number of responses.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions import timecols as tc
from chatlens.operators.logs import response_facts

ERROR = 0.01
PERCENTS = (50, 95, 99)


def _growth(error: float) -> float:
    return (1 + error) / (1 - error)


def latency_bin(latency: Column, error: float = ERROR) -> Column:
    """The bin of a latency: 0 for zero, negative for negative values, rising with the value."""
    size = F.ceil(F.log(F.abs(latency)) / F.lit(math.log(_growth(error)))) + 1
    return F.when(latency == 0, 0).otherwise(F.signum(latency) * size).cast("int")


def bin_latency(number: Column, error: float = ERROR) -> Column:
    """The latency that stands for a bin: within ``error`` of every value in it."""
    growth = _growth(error)
    return F.signum(number) * F.pow(F.lit(growth), F.abs(number) - 1) * F.lit(2 / (growth + 1))


def latency_counts(logs: DataFrame, step: str = "1 minute", error: float = ERROR) -> DataFrame:
    """Successful responses per bucket of time and latency bin: bucket, bin, n."""
    return (response_facts(logs)
            .groupBy(tc.bucket("ts", step).alias("bucket"), latency_bin(F.col("latency_ms"), error).alias("bin"))
            .agg(F.count(F.lit(1)).alias("n")))


def add_up(counts: DataFrame, step: str) -> DataFrame:
    """Counts of longer buckets from those of shorter ones that they are made of."""
    return counts.groupBy(tc.bucket("bucket", step).alias("bucket"), "bin").agg(F.sum("n").alias("n"))


def percentiles_from_counts(counts: DataFrame, error: float = ERROR) -> DataFrame:
    """Responses and p50, p95 and p99 latency per bucket.

    A percentile is the smallest latency that at least that share of the responses
    doesn't exceed. A bucket has one row per bin in use: about 1,100 bins span one
    millisecond to a month at an error of 1%.
    """
    bucket = Window.partitionBy("bucket")
    upto = bucket.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = counts.select("bucket", "bin", F.sum("n").over(upto).alias("_upto"), F.sum("n").over(bucket).alias("_all"))
    return summed.groupBy("bucket").agg(F.max("_all").alias("n"), *[
        bin_latency(F.min(F.when(F.col("_upto") * 100 >= F.col("_all") * p, F.col("bin"))), error).alias(f"p{p}")
        for p in PERCENTS])


def latency_by_period(minutes: DataFrame, periods: tuple[str, ...] = ("1 hour", "1 day"),
                      error: float = ERROR) -> DataFrame:
    """Percentiles of every hour and day (UTC), from stored counts per minute.

    Each period is made from the one before it, so ``periods`` go from short to long.
    """
    result, counts = None, minutes
    for period in periods:
        counts = add_up(counts, period)
        found = percentiles_from_counts(counts, error).select(F.lit(period).alias("period"), "*")
        result = found if result is None else result.unionByName(found)
    return result
