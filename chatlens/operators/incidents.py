"""Incident intervals from toggle events, and lookups of what was active when.

A step function over time (which incidents are on, which deploy period is
current) has few change points. Rows are matched to the step that holds
their timestamp with a range join bucketed by day: each bounded step is
listed once per day it covers and joined on (day, start <= ts < end), and
the final open-ended step is a one-row frame. No row is ever paired with
more than one step, so the join cannot fan out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions import timecols as tc
from chatlens.functions.scoring import STAGES
from chatlens.operators.logs import is_response_fact
from chatlens.session import materialize

# Incident names the service accepts.
KNOWN_INCIDENTS = ["rag_slow", "tool_fail", "cost_spike"]

TOGGLE_EVENTS = ["incident_enabled", "incident_disabled"]


def _toggles(logs: DataFrame) -> DataFrame:
    return logs.where(F.col("event").isin(*TOGGLE_EVENTS) & F.col("ts").isNotNull()).select(
        "ts", F.col("payload.name").alias("name"),
        (F.col("event") == "incident_enabled").alias("on"))


def rejected_toggles(logs: DataFrame, known: Sequence[str] = KNOWN_INCIDENTS) -> DataFrame:
    """Toggle events whose incident name is not a known one."""
    t = _toggles(logs)
    return t.where(~F.coalesce(F.col("name").isin(*known), F.lit(False))).select(
        "ts", "name", F.when(F.col("on"), "incident_enabled").otherwise("incident_disabled").alias("event"))


def incident_intervals(logs: DataFrame, known: Sequence[str] = KNOWN_INCIDENTS) -> DataFrame:
    """Active intervals per incident: (name, started_at, ended_at, active).

    After any toggle the state equals that toggle (enable -> on, disable ->
    off), so an interval starts at an enable whose previous toggle is not an
    enable and ends at the next disable. Disables sort first at equal ts.
    """
    t = _toggles(logs).where(F.col("name").isin(*known))
    w = Window.partitionBy("name").orderBy("ts", "on")
    t = t.withColumn("_prev", F.lag("on").over(w)).withColumn(
        "_next_off", F.first(F.when(~F.col("on"), F.col("ts")), ignorenulls=True).over(
            w.rowsBetween(1, Window.unboundedFollowing)))
    starts = t.where(F.col("on") & ~F.coalesce(F.col("_prev"), F.lit(False)))
    return starts.select("name", F.col("ts").alias("started_at"), F.col("_next_off").alias("ended_at"),
                         F.col("_next_off").isNull().alias("active"))


def step_lookup(rows: DataFrame, ts: str, steps: DataFrame, value_cols: Sequence[str],
                block: str = "1 hour") -> DataFrame:
    """Attach to each row the values of the step holding its timestamp.

    ``steps`` has ``start`` (timestamp) and ``value_cols``; a step lasts
    until the next start. Rows before the first step get nulls. Steps are
    listed once per ``block`` they cover, and rows join on their block, so
    even a sort-merge join spreads one day's rows over many tasks.
    """
    from chatlens.session import materialize
    order = Window.orderBy("start")
    # The few steps feed both the listed blocks and the open-ended tail;
    # they are computed once.
    segs = materialize(steps.select("start", *value_cols).withColumn("end", F.lead("start").over(order)))
    bounded = segs.where(F.col("end").isNotNull())
    day_us = tc.step_micros(block)
    start_us = F.unix_micros("start")
    end_us = F.unix_micros("end") - F.lit(1)
    days = bounded.select(
        F.col("start").alias("_s"), F.col("end").alias("_e"), *[F.col(c).alias(f"_v_{c}") for c in value_cols],
        F.explode(F.sequence(tc.floor_micros(start_us, day_us), tc.floor_micros(end_us, day_us),
                             F.lit(day_us))).alias("_day"))
    # The open-ended last step as exactly one row (nulls when there are no steps).
    tail = segs.agg(F.max_by(F.struct(F.col("start").alias("_ts"),
                                      *[F.col(c).alias(f"_t_{c}") for c in value_cols]),
                             F.col("start")).alias("_tail")).select("_tail.*")
    keyed = rows.withColumn("_day", tc.floor_micros(F.unix_micros(F.col(ts)), day_us))
    cond = ((F.col("_rday") == F.col("_day")) & (F.col("_s") <= F.col(ts)) & (F.col(ts) < F.col("_e")))
    joined = keyed.join(days.withColumnRenamed("_day", "_rday"), cond, "left")
    joined = joined.crossJoin(F.broadcast(tail))
    out = joined
    for c in value_cols:
        out = out.withColumn(c, F.coalesce(F.col(f"_v_{c}"), F.when(F.col(ts) >= F.col("_ts"), F.col(f"_t_{c}"))))
    drop = ["_day", "_rday", "_s", "_e", "_ts"] + [f"_v_{c}" for c in value_cols] + [f"_t_{c}" for c in value_cols]
    return out.drop(*drop)


def incident_steps(intervals: DataFrame, known: Sequence[str] = KNOWN_INCIDENTS) -> DataFrame:
    """Change points of the set of active incidents: (start, active, intervals).

    A running count of starts minus ends per known name, evaluated at each
    interval boundary; ``active`` holds the names with a positive count and
    ``intervals`` these names with the start of the interval they are in.
    """
    names = list(dict.fromkeys(known))
    ev = (intervals.select(F.col("started_at").alias("start"), "name", F.lit(1).alias("d"))
          .unionByName(intervals.where(F.col("ended_at").isNotNull())
                       .select(F.col("ended_at").alias("start"), "name", F.lit(-1).alias("d"))))
    per_t = ev.groupBy("start").agg(*[
        F.sum(F.when(F.col("name") == n, F.col("d")).otherwise(0)).alias(f"_d{i}")
        for i, n in enumerate(names)], *[
        F.max(F.when((F.col("name") == n) & (F.col("d") > 0), F.col("start"))).alias(f"_b{i}")
        for i, n in enumerate(names)])
    w = Window.orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    state = per_t.select("start", *[F.sum(f"_d{i}").over(w).alias(f"_s{i}") for i in range(len(names))],
                         *[F.max(f"_b{i}").over(w).alias(f"_b{i}") for i in range(len(names))])
    active = F.array_sort(F.filter(
        F.array(*[F.when(F.col(f"_s{i}") > 0, F.lit(n)) for i, n in enumerate(names)]),
        lambda x: x.isNotNull()))
    intervals = F.filter(
        F.array(*[F.when(F.col(f"_s{i}") > 0, F.struct(F.lit(n).alias("name"), F.col(f"_b{i}").alias("started_at")))
                  for i, n in enumerate(names)]), lambda x: x.isNotNull())
    return state.select("start", active.alias("active"), intervals.alias("intervals"))


def tag_incident_requests(logs: DataFrame, known: Sequence[str] = KNOWN_INCIDENTS) -> DataFrame:
    """Each timed arrival with the sorted names of incidents active at its ts."""
    steps = incident_steps(incident_intervals(logs, known), known)
    arrivals = logs.where((F.col("event") == "request_received") & F.col("ts").isNotNull()) \
        .select("ts", "correlation_id", "feature")
    tagged = step_lookup(arrivals, "ts", steps, ["active"])
    return tagged.select("ts", "correlation_id", "feature",
                         F.coalesce(F.col("active"), F.array().cast("array<string>")).alias("active_incidents"))


def incident_impact_summary(logs: DataFrame, known: Sequence[str] = KNOWN_INCIDENTS) -> DataFrame:
    """Traffic, failures, latency, output tokens and cost per incident and for 'none'."""
    steps = incident_steps(incident_intervals(logs, known), known)
    rows = logs.where(F.col("ts").isNotNull()).select(
        "ts", "event", "latency_ms", "tokens_out", "cost_usd", is_response_fact().alias("_fact"))
    tagged = step_lookup(rows, "ts", steps, ["active"])
    active = F.coalesce(F.col("active"), F.array().cast("array<string>"))
    exploded = tagged.withColumn(
        "incident", F.explode(F.when(F.size(active) > 0, active).otherwise(F.array(F.lit("none")))))
    fact = F.col("_fact")
    agg = exploded.groupBy("incident").agg(
        F.count_if(F.col("event") == "request_received").alias("requests"),
        F.count_if(F.col("event") == "request_failed").alias("failures"),
        F.count_if(fact).alias("responses"),
        F.avg(F.when(fact, F.col("latency_ms"))).alias("mean_latency_ms"),
        F.percentile(F.when(fact, F.col("latency_ms")), F.lit(0.95)).alias("p95_latency_ms"),
        F.avg(F.when(fact, F.col("tokens_out"))).alias("mean_tokens_out"),
        F.sum(F.when(fact, F.col("cost_usd"))).alias("cost_usd"))
    names = logs.sparkSession.createDataFrame([(n,) for n in list(dict.fromkeys(known)) + ["none"]],
                                              "incident string")
    zero = F.lit(0).cast("long")
    return names.join(agg, "incident", "left").select(
        "incident", F.coalesce("requests", zero).alias("requests"),
        F.coalesce("failures", zero).alias("failures"), F.coalesce("responses", zero).alias("responses"),
        "mean_latency_ms", F.col("p95_latency_ms").cast("double").alias("p95_latency_ms"),
        "mean_tokens_out", F.coalesce("cost_usd", F.lit(0.0)).alias("cost_usd"))


def before_after_comparison(logs: DataFrame, cutoff, span_minutes: int | None = None) -> DataFrame:
    """Traffic, error rate, latency and cost before and after ``cutoff``.

    ``cutoff`` is a timestamp value or a one-row DataFrame with ``cutoff``.
    'before' covers [cutoff - span, cutoff) and 'after' [cutoff, cutoff + span);
    without a span both sides are unbounded. With a null cutoff both are empty.
    """
    if isinstance(cutoff, DataFrame):
        cut = cutoff.select(F.col("cutoff").cast("timestamp").alias("_cut"))
    else:
        cut = logs.sparkSession.range(1).select(F.lit(cutoff).cast("timestamp").alias("_cut"))
    rows = logs.where(F.col("ts").isNotNull()).crossJoin(F.broadcast(cut))
    period = F.when(F.col("ts") < F.col("_cut"), "before").when(F.col("ts") >= F.col("_cut"), "after")
    if span_minutes is not None:
        span = F.make_dt_interval(mins=F.lit(span_minutes))
        rows = rows.where((F.col("ts") >= F.col("_cut") - span) & (F.col("ts") < F.col("_cut") + span))
    rows = rows.withColumn("period", period).withColumn("_fact", is_response_fact())
    fact = F.col("_fact")
    agg = rows.groupBy("period").agg(
        F.count_if(F.col("event") == "request_received").alias("requests"),
        F.count_if(F.col("event") == "request_failed").alias("failed"),
        F.count_if(fact).alias("responses"),
        F.avg(F.when(fact, F.col("latency_ms"))).alias("mean_latency_ms"),
        F.percentile(F.when(fact, F.col("latency_ms")), F.lit(0.95)).alias("p95_latency_ms"),
        F.sum(F.when(fact, F.col("cost_usd"))).alias("total_cost_usd"))
    periods = logs.sparkSession.createDataFrame([("before",), ("after",)], "period string")
    zero = F.lit(0).cast("long")
    out = periods.join(agg, "period", "left").select(
        "period", F.coalesce("requests", zero).alias("requests"), F.coalesce("failed", zero).alias("failed"),
        F.coalesce("responses", zero).alias("responses"), "mean_latency_ms",
        F.col("p95_latency_ms").cast("double").alias("p95_latency_ms"),
        F.coalesce("total_cost_usd", F.lit(0.0)).alias("total_cost_usd"))
    rate = F.when(F.col("failed") + F.col("responses") > 0,
                  F.col("failed") / (F.col("failed") + F.col("responses")) * F.lit(100.0))
    return out.select("period", "requests", "failed", "responses", rate.alias("error_rate_pct"),
                      "mean_latency_ms", "p95_latency_ms", "total_cost_usd")


def incident_root_cause(logs: DataFrame, known: Sequence[str] = KNOWN_INCIDENTS) -> DataFrame:
    """Evidence of each incident's cause, against the time without incidents.

    Per interval: failures, the users they hit, the leading error type, the
    stage whose mean duration rose most (with the rise in ms) and the ratio of
    mean output tokens. Each log row is read once and counts in every interval
    that holds it; rows in none are the baseline.
    """
    intervals = materialize(incident_intervals(logs, known))
    failed, fact = F.col("event") == "request_failed", F.col("_fact")
    rows = (logs.where(F.col("ts").isNotNull())
            .withColumn("_fact", is_response_fact()).where(failed | fact)
            .select("ts", "event", "user_id_hash", "error_type", "tokens_out", "spans", "_fact"))
    tagged = step_lookup(rows, "ts", incident_steps(intervals, known), ["intervals"])
    inside = tagged.withColumn("_in", F.explode_outer("intervals"))
    measures = [F.avg(F.when(fact, F.col("spans")[s])).alias(s) for s in STAGES]
    evidence = materialize(inside.groupBy(F.col("_in.name").alias("name"), F.col("_in.started_at").alias("started_at")).agg(
        F.count_if(failed).alias("failures"),
        F.count_distinct(F.when(failed, F.col("user_id_hash"))).alias("affected_users"),
        F.mode(F.when(failed, F.coalesce("error_type", F.lit("unknown"))), True).alias("top_error_type"),
        F.avg(F.when(fact, F.col("tokens_out"))).alias("tokens"), *measures))
    # An aggregate without groups is one row, even if every row lies in an incident.
    usual = evidence.where(F.col("name").isNull()).agg(
        *[F.first(c).alias(f"usual_{c}") for c in ["tokens", *STAGES]])
    increases = F.array(*[
        F.when((F.col(s) - F.col(f"usual_{s}")).isNotNull(), F.struct(
            (F.col(s) - F.col(f"usual_{s}")).alias("ms"), F.lit(-i).alias("order"), F.lit(s).alias("stage")))
        for i, s in enumerate(STAGES)])
    zero = F.lit(0).cast("long")
    return (intervals.join(evidence, ["name", "started_at"], "left").crossJoin(F.broadcast(usual))
            .withColumn("_slowed", F.array_max(increases))
            .select("name", "started_at", "ended_at", F.coalesce("failures", zero).alias("failures"),
                    F.coalesce("affected_users", zero).alias("affected_users"), "top_error_type",
                    F.col("_slowed.stage").alias("slowed_stage"), F.col("_slowed.ms").alias("slowdown_ms"),
                    F.try_divide("tokens", "usual_tokens").alias("token_ratio")))
