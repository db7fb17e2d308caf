"""Trace views over the event log: failures, catalog, waterfall bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions import timecols as tc
from chatlens.functions.scoring import STAGES, failed_stage
from chatlens.operators.logs import number_in_order, response_facts, trailing_window, usable_id

SPREAD = 32


def classify_failed_stage(logs: DataFrame) -> DataFrame:
    """Each failed request with the stage its error text blames."""
    fails = logs.where(F.col("event") == "request_failed")
    error_type = F.coalesce(F.col("error_type"), F.lit("unknown"))
    detail = F.coalesce(F.col("payload.detail"), F.lit(""))
    return fails.select("ts", "correlation_id", error_type.alias("error_type"),
                        detail.alias("detail"), failed_stage(detail, error_type).alias("stage"))


def failed_traces(logs: DataFrame, window: int | None = None) -> DataFrame:
    """Failures paired with every arrival line of the same correlation id.

    A left equi-join; null ids never match. Elapsed time is truncated to
    whole milliseconds and is 0 without an arrival. Ids that stand for none
    ('' and 'MISSING') are shared by very many lines, so their failures are
    spread over ``SPREAD`` tasks, each of which gets all of their arrivals.
    """
    rows = trailing_window(logs, window)
    fails = classify_failed_stage(rows.where(F.col("event") == "request_failed"))
    arrivals = rows.where((F.col("event") == "request_received") & F.col("correlation_id").isNotNull()) \
        .select(F.col("correlation_id").alias("_aid"), F.col("ts").alias("arrival_ts"))
    parts = F.when(usable_id("_aid"), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    arrivals = arrivals.withColumn("_apart", F.explode(parts))
    part = F.when(usable_id("correlation_id"), 0).otherwise(F.pmod(F.hash("ts", "detail"), F.lit(SPREAD)))
    joined = fails.withColumn("_part", part).join(
        arrivals, (F.col("correlation_id") == F.col("_aid")) & (F.col("_part") == F.col("_apart")), "left")
    latency = F.coalesce(tc.millis_between(F.col("ts"), F.col("arrival_ts")), F.lit(0).cast("long"))
    return joined.select("correlation_id", "ts", "arrival_ts", latency.alias("latency_ms"),
                         "error_type", "detail", "stage")


def trace_entries(logs: DataFrame, window: int | None = None, tz: str = "UTC+7") -> DataFrame:
    """Every viewable trace, in no order."""
    rows = trailing_window(logs, window).where(F.col("spans").isNotNull())
    facts = response_facts(rows, extra=[F.col("spans.total").alias("_total")])
    ok = facts.select("correlation_id", "ts", F.lit("success").alias("status"),
                      F.coalesce(F.col("_total"), F.col("latency_ms")).alias("duration_ms"),
                      F.lit(None).cast("string").alias("error_type"))
    bad = failed_traces(logs, window).select(
        "correlation_id", "ts", F.lit("failed").alias("status"), F.col("latency_ms").alias("duration_ms"), "error_type")
    return ok.unionByName(bad).select("correlation_id", "ts", tc.local_clock("ts", tz).alias("local_time"), "status",
                                      "duration_ms", "error_type")


def trace_catalog(logs: DataFrame, window: int | None = None, tz: str = "UTC+7") -> DataFrame:
    """Every viewable trace, successes then failures, numbered from 1."""
    # Ties in ts may be numbered in any order; the extra keys only make
    # reruns agree.
    order = [F.col("status") == "failed", F.col("ts"), F.col("correlation_id"), F.col("duration_ms"), F.col("error_type")]
    entries = trace_entries(logs, window, tz)
    return number_in_order(entries, order, "entry_no").select("entry_no", *entries.columns)


def trace_waterfall(logs: DataFrame, window: int | None = None) -> DataFrame:
    """Stage bars of each catalog trace: (position, stage, offset, duration).

    Successes show parse always and other stages only with a positive
    duration, offset by the stages before them; a failure is one bar of
    its blamed stage lasting max(latency, 1) ms.
    """
    rows = trailing_window(logs, window).where(F.col("spans").isNotNull())
    facts = response_facts(rows, extra=[F.col("spans").alias("_spans")])
    stages = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(s).alias("stage"),
                                F.coalesce(F.col("_spans")[s], F.lit(0).cast("long")).alias("d"))
                       for i, s in enumerate(STAGES)])
    shown = F.filter(stages, lambda x: (x["i"] == 0) | (x["d"] > 0))
    # Offsets are a running sum inside one trace's array, not a window over rows.
    ok = facts.select(
        "correlation_id", "ts", F.lit("success").alias("status"),
        F.inline(F.transform(shown, lambda x, k: F.struct(
            (k + 1).cast("int").alias("position"), x["stage"].alias("stage"),
            F.aggregate(F.slice(shown, 1, k), F.lit(0).cast("long"),
                        lambda acc, y: acc + y["d"]).alias("offset_ms"),
                        x["d"].alias("duration_ms")))))
    bad = failed_traces(logs, window).select(
        "correlation_id", "ts", F.lit("failed").alias("status"), F.lit(1).alias("position"),
        "stage", F.lit(0).cast("long").alias("offset_ms"),
        F.greatest(F.col("latency_ms"), F.lit(1).cast("long")).alias("duration_ms"))
    return ok.unionByName(bad)


def span_details(logs: DataFrame) -> DataFrame:
    """One wide row of stage durations (zeros for nulls) per successful trace."""
    facts = response_facts(logs.where(F.col("spans").isNotNull()),
                           extra=[F.col("spans").alias("_spans")])
    zero = F.lit(0).cast("long")
    return facts.select("correlation_id", "ts",
                        *[F.coalesce(F.col("_spans")[s], zero).alias(f"{s}_ms") for s in STAGES],
                        F.coalesce(F.col("_spans.total"), zero).alias("total_ms"))


def select_trace(logs: DataFrame, entry_no: int | None = None, window: int | None = None) -> DataFrame:
    """One catalog entry: by number, else the latest failure, else the latest success.

    Only a number needs the catalog in order. The latest entry is found in one pass.
    """
    if entry_no is not None:
        return trace_catalog(logs, window).where(F.col("entry_no") == F.lit(entry_no)).drop("entry_no")
    entries = trace_entries(logs, window)
    latest = F.struct((F.col("status") == "failed").alias("f"), F.col("ts"), F.col("correlation_id"))
    best = entries.agg(F.max_by(F.struct(*entries.columns), latest).alias("_t"))
    return best.where(F.col("_t").isNotNull()).select("_t.*")


def slowest_traces(logs: DataFrame, k: int = 10, minutes: int = 60) -> DataFrame:
    """The ``k`` slowest successful responses in the trailing window."""
    facts = response_facts(trailing_window(logs, minutes))
    order = [F.col("latency_ms").desc(), F.col("correlation_id").asc_nulls_last(), F.col("ts").asc()]
    top = facts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "correlation_id", "ts", "feature", "latency_ms", "retrieval_ms")
