"""Runbook diagnostics: stage time, failure causes, quality drift,
low-quality traces, request reconciliation and log scrubbing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions import pii
from chatlens.functions.pii import redact
from chatlens.functions.scoring import SLOW_RETRIEVAL_MS, STAGES, stage_cause
from chatlens.operators.incidents import step_lookup
from chatlens.operators.logs import LOG_COLUMNS, response_facts, trailing_window, usable_id
from chatlens.operators.traces import classify_failed_stage


def stage_latency_share(logs: DataFrame, window: int | None = None) -> DataFrame:
    """Total, mean and share of time per pipeline stage; flags the dominant one."""
    rows = trailing_window(logs, window).where(F.col("spans").isNotNull())
    facts = response_facts(rows, extra=[F.col("spans").alias("_spans")])
    totals = facts.agg(F.count(F.lit(1)).alias("_n"), *[
        F.sum(F.coalesce(F.col("_spans")[s], F.lit(0).cast("long"))).alias(s) for s in STAGES])
    per = totals.where(F.col("_n") > 0).select(
        "_n", F.inline(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(s).alias("stage"),
                                          F.col(s).cast("long").alias("total_ms"))
                                 for i, s in enumerate(STAGES)])))
    everything = F.sum("total_ms").over(Window.partitionBy())
    best = F.max(F.struct("total_ms", (-F.col("i")).alias("ni"))).over(Window.partitionBy())
    return per.select(
        "stage", "total_ms", (F.col("total_ms") / F.col("_n")).alias("mean_ms"),
        F.when(everything != 0, F.col("total_ms") / everything * F.lit(100.0)).alias("share_pct"),
        ((best["total_ms"] == F.col("total_ms")) & (best["ni"] == -F.col("i"))).alias("dominant"))


def failures_by_cause(logs: DataFrame, window: int | None = None) -> DataFrame:
    """Failed requests per (cause, blamed stage, error type)."""
    rows = trailing_window(logs, window)
    failed = classify_failed_stage(rows)
    return failed.groupBy(stage_cause(F.col("stage")).alias("cause"), "stage", "error_type").agg(
        F.count(F.lit(1)).alias("failures"))


def quality_drift(logs: DataFrame, slow_ms: int = SLOW_RETRIEVAL_MS) -> DataFrame:
    """Quality, prompt size and slow retrieval per feature and deploy period.

    A deploy period starts at each distinct ``app_started`` timestamp; each
    response is matched to the latest start at or before it.
    """
    starts = (logs.where((F.col("event") == "app_started") & F.col("ts").isNotNull())
              .select(F.col("ts").alias("start")).distinct()
              .withColumn("period_start", F.col("start")))
    facts = response_facts(logs)
    tagged = step_lookup(facts, "ts", starts, ["period_start"])
    per = tagged.groupBy("feature", "period_start").agg(
        F.count(F.lit(1)).alias("responses"),
        F.avg("quality_score").alias("mean_quality"),
        F.avg("tokens_in").alias("mean_tokens_in"),
        (F.count_if(F.col("retrieval_ms") > F.lit(slow_ms)) / F.count(F.lit(1)) * F.lit(100.0)).alias("slow_pct"))
    prev = F.lag("mean_quality").over(Window.partitionBy("feature").orderBy(F.col("period_start").asc_nulls_first()))
    return per.withColumn("quality_change", F.col("mean_quality") - prev)


def low_quality_traces(logs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Low-quality responses whose correlation id also has error-level lines."""
    errors = (logs.where((F.col("level") == "error") & usable_id("correlation_id"))
              .groupBy(F.col("correlation_id").alias("_eid"))
              .agg(F.array_sort(F.collect_set("error_type")).alias("error_types")))
    facts = response_facts(logs).where((F.col("quality_score") < F.lit(threshold)) & usable_id("correlation_id"))
    return facts.join(errors, F.col("correlation_id") == F.col("_eid"), "inner").select(
        "ts", "correlation_id", "feature", "quality_score", "error_types")


def request_outcome_reconciliation(logs: DataFrame) -> DataFrame:
    """Per correlation id: arrivals, outcomes, anomaly lines and a completeness status."""
    rows = logs.where(usable_id("correlation_id"))
    agg = rows.groupBy("correlation_id").agg(
        F.count_if(F.col("event") == "request_received").alias("received"),
        F.count_if(F.col("event") == "response_sent").alias("responded"),
        F.count_if(F.col("event") == "request_failed").alias("failed"),
        F.count_if(F.col("event").isin("rag_slow", "cost_spike")).alias("anomalies"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    outcomes = F.col("responded") + F.col("failed")
    status = (F.when((F.col("received") == 1) & (outcomes == 1), "complete")
              .when((F.col("received") == 0) & (outcomes >= 1), "no_arrival")
              .when((F.col("received") >= 1) & (outcomes == 0), "no_outcome")
              .otherwise("ambiguous"))
    return agg.select("correlation_id", "received", "responded", "failed", "anomalies",
                      status.alias("status"), "first_ts", "last_ts")


PAYLOAD_TEXT_FIELDS = ["message_preview", "answer_preview", "detail", "name"]


def scrub_logs(logs: DataFrame, rules: Sequence[tuple] | None = None,
               extra_columns: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Redact the event name and the payload's text fields (and ``extra_columns``).

    Other columns, nested values and non-text payload fields are copied;
    ``keep`` names further columns to carry along after the log columns.
    """
    payload = F.when(F.col("payload").isNotNull(), F.struct(*[
        (redact(F.col(f"payload.{f}"), rules) if f in PAYLOAD_TEXT_FIELDS else F.col(f"payload.{f}")).alias(f)
        for f in ["message_preview", "answer_preview", "detail", "name", "tracing_enabled"]]))
    changed = {"event": redact(F.col("event"), rules), "payload": payload}
    for c in extra_columns:
        changed[c] = redact(F.col(c), rules)
    return logs.select(*[changed.get(c, F.col(c)).alias(c) for c in LOG_COLUMNS], *keep)


def failure_fingerprints(logs: DataFrame) -> DataFrame:
    """Failed requests grouped into distinct problems, by error type and message template.

    The template is the first line of the error text with every word that holds a
    digit replaced by '#', so that ids, times and amounts do not tell problems apart.
    A problem is new if it was first seen at or after the latest start of the service.
    """
    line = F.substring_index(F.coalesce("payload.detail", F.lit("")), "\n", 1)
    words = F.filter(F.split(line, f"(?U)[{pii.SPACE}]+"), lambda w: w != "")
    template = F.array_join(F.transform(words, lambda w: F.when(w.rlike("[0-9]"), "#").otherwise(w)), " ")
    problems = (logs.where(F.col("event") == "request_failed")
                .groupBy(F.coalesce("error_type", F.lit("unknown")).alias("error_type"), template.alias("template"))
                .agg(F.count("*").alias("failures"), F.count_distinct("user_id_hash").alias("users"),
                     F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")))
    started = logs.where(F.col("event") == "app_started").agg(F.max("ts").alias("_started"))
    return (problems.crossJoin(F.broadcast(started))
            .withColumn("new_since_start", F.coalesce(F.col("first_seen") >= F.col("_started"), F.lit(False)))
            .drop("_started"))
