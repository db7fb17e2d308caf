"""Time series over the event log: the dashboard's panels.

Each series aggregates its own input rows per bucket and then spans every
bucket from the first to the last one holding an input row, with idle
buckets filled. Filling never sorts or shuffles the spine itself: the
aggregated buckets are grouped per day (at most one entry per bucket of the
day), the days between the bounds are listed, and each day row expands into
its buckets in a narrow stage. A stray timestamp decades away therefore
costs generated rows but no shuffle or global sort of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions import timecols as tc
from chatlens.operators.logs import (is_response_fact, response_facts,
                                     restrict_time, trailing_window)
from chatlens.functions.scoring import doubtful_answer
from chatlens.session import materialize

PCTS = (0.5, 0.95, 0.99)


def _parallelism(df: DataFrame) -> int:
    return max(df.sparkSession.sparkContext.defaultParallelism, 1)


def fill_gaps(agg: DataFrame, values: dict[str, Column | None], step: str = "1 minute",
              bucket_col: str = "bucket", carry: Sequence[str] = (),
              bounds: DataFrame | None = None) -> DataFrame:
    """Spread ``agg`` (one row per bucket) over every bucket of its range.

    ``values`` maps each value column to its fill for idle buckets (a
    literal column, or None for null). Columns in ``carry`` take the value
    of the latest earlier non-idle bucket instead (and their own fill before
    the first). ``bounds`` may give a one-row frame with columns ``lo`` and
    ``hi`` (bucket starts); by default the range of ``agg`` itself is used.
    """
    step_us = tc.step_micros(step)
    day_us = tc.MICROS_PER_DAY
    if day_us % step_us:
        raise ValueError("bucket step must divide a day")
    names = list(values)
    # The aggregate (one row per bucket) feeds the bounds, the per-day maps
    # and both kinds of day; it is computed once.
    agg = materialize(agg)
    keyed = agg.select(F.unix_micros(F.col(bucket_col)).alias("_b"), *names)
    keyed = keyed.withColumn("_day", tc.floor_micros(F.col("_b"), day_us))
    if bounds is None:
        bounds = keyed.agg(F.min("_b").alias("_lo"), F.max("_b").alias("_hi"))
    else:
        bounds = bounds.select(F.unix_micros("lo").alias("_lo"), F.unix_micros("hi").alias("_hi"))
    days = (bounds.where(F.col("_lo").isNotNull() & (F.col("_lo") <= F.col("_hi")))
            .select("_lo", "_hi", F.explode(F.sequence(
                tc.floor_micros(F.col("_lo"), day_us), tc.floor_micros(F.col("_hi"), day_us),
                F.lit(day_us))).alias("_day")))
    # At most day/step entries per day: a bounded group whatever the data size.
    per_day = keyed.groupBy("_day").agg(
        F.map_from_entries(F.collect_list(F.struct("_b", F.struct(*names)))).alias("_m"),
        *([F.array_sort(F.collect_list(F.struct("_b", *carry))).alias("_c")] if carry else []))
    spine = days.join(per_day, "_day", "left")
    if carry:
        last_of_day = F.try_element_at(F.col("_c"), F.lit(-1))
        spine = spine.withColumn(
            "_carry_in",
            F.last(F.when(F.col("_c").isNotNull(), last_of_day), ignorenulls=True).over(
                Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)))
    spine = spine.repartition(_parallelism(agg), "_day")
    first = F.greatest(F.col("_day"), F.col("_lo"))
    last = F.least(F.col("_day") + F.lit(day_us - step_us), F.col("_hi"))

    def bucket_row(b: Column) -> Column:
        # A day with data builds its own buckets, reading the day's lookup
        # map in place instead of copying it onto every generated row.
        hit = F.try_element_at(F.col("_m"), b)
        fields = [F.timestamp_micros(b).alias(bucket_col)]
        for name in names:
            fill = values[name]
            if name in carry:
                before = F.try_element_at(F.filter(F.col("_c"), lambda x: x["_b"] <= b), F.lit(-1))
                got = F.coalesce(before[name], F.col("_carry_in")[name])
            else:
                got = hit[name]
            fields.append((F.coalesce(got, fill) if fill is not None else got).alias(name))
        return F.struct(*fields)

    busy = spine.where(F.col("_m").isNotNull()).select(
        F.inline(F.transform(F.sequence(first, last, F.lit(step_us)), bucket_row)))
    # Idle days (most of a long, sparse range) only need constant fills.
    idle_cols = [F.timestamp_micros(F.col("_b")).alias(bucket_col)]
    for name in names:
        fill = values[name]
        if name in carry:
            got = F.coalesce(F.col("_carry_in")[name], fill if fill is not None else F.lit(None))
        else:
            got = fill if fill is not None else F.lit(None).cast(agg.schema[name].dataType)
        idle_cols.append(got.cast(agg.schema[name].dataType).alias(name))
    idle = (spine.where(F.col("_m").isNull())
            .select("*", F.explode(F.sequence(first, last, F.lit(step_us))).alias("_b"))
            .select(*idle_cols))
    return busy.unionByName(idle)


def _series_input(logs: DataFrame, start=None, end=None) -> DataFrame:
    return restrict_time(logs, start, end)


def traffic_qps(logs: DataFrame, start=None, end=None, step: str = "1 minute") -> DataFrame:
    """Arrivals per bucket and the rate per second (requests / 60 for minutes)."""
    rows = _series_input(logs, start, end).where(F.col("event") == "request_received")
    return _traffic(rows.groupBy(tc.bucket("ts", step).alias("bucket")).agg(
        F.count(F.lit(1)).alias("requests")), step)


def _traffic(agg: DataFrame, step: str) -> DataFrame:
    filled = fill_gaps(agg, {"requests": F.lit(0).cast("long")}, step)
    seconds = tc.step_micros(step) / tc.MICROS_PER_SECOND
    return filled.withColumn("qps", F.col("requests") / F.lit(float(seconds)))


def latency_percentiles(logs: DataFrame, start=None, end=None, step: str = "1 minute") -> DataFrame:
    """Interpolated p50/p95/p99 latency of successful responses per bucket."""
    facts = response_facts(_series_input(logs, start, end))
    agg = facts.groupBy(tc.bucket("ts", step).alias("bucket")).agg(
        F.percentile("latency_ms", F.array(*[F.lit(p) for p in PCTS])).alias("_p"))
    agg = agg.select("bucket", *[F.col("_p")[i].alias(n) for i, n in enumerate(("p50", "p95", "p99"))])
    return fill_gaps(agg, {"p50": None, "p95": None, "p99": None}, step)


def error_rate(logs: DataFrame, start=None, end=None, step: str = "1 minute") -> DataFrame:
    """Log lines, error-level lines and the error share of lines per bucket."""
    rows = _series_input(logs, start, end)
    return _errors(rows.groupBy(tc.bucket("ts", step).alias("bucket")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("level") == "error").alias("errors")), step)


def _errors(agg: DataFrame, step: str) -> DataFrame:
    zero = F.lit(0).cast("long")
    filled = fill_gaps(agg, {"total": zero, "errors": zero}, step)
    return filled.withColumn(
        "error_pct", F.col("errors") / F.greatest(F.col("total"), F.lit(1)) * F.lit(100.0))


def cost_per_minute(logs: DataFrame, start=None, end=None, step: str = "1 minute") -> DataFrame:
    """Total cost of successful responses per bucket."""
    facts = response_facts(_series_input(logs, start, end))
    agg = facts.groupBy(tc.bucket("ts", step).alias("bucket")).agg(
        F.sum("cost_usd").alias("cost_usd"))
    return fill_gaps(agg, {"cost_usd": F.lit(0.0)}, step)


def tokens_per_minute(logs: DataFrame, start=None, end=None, step: str = "1 minute") -> DataFrame:
    """Input and output tokens of successful responses per bucket."""
    facts = response_facts(_series_input(logs, start, end))
    agg = facts.groupBy(tc.bucket("ts", step).alias("bucket")).agg(
        F.sum("tokens_in").alias("tokens_in"), F.sum("tokens_out").alias("tokens_out"))
    zero = F.lit(0).cast("long")
    return fill_gaps(agg, {"tokens_in": zero, "tokens_out": zero}, step)


def cumulative_cost(logs: DataFrame, start=None, end=None, step: str = "1 minute") -> DataFrame:
    """Running total of cost per bucket, carried over idle buckets.

    The running sum is taken over the non-idle buckets only (one row per
    bucket with data), then carried across the filled spine.
    """
    facts = response_facts(_series_input(logs, start, end))
    agg = facts.groupBy(tc.bucket("ts", step).alias("bucket")).agg(
        F.sum("cost_usd").alias("cost_usd"))
    running = agg.withColumn(
        "cumulative_cost_usd",
        F.sum("cost_usd").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)))
    return fill_gaps(running, {"cost_usd": F.lit(0.0), "cumulative_cost_usd": F.lit(0.0)},
                     step, carry=["cumulative_cost_usd"])


def cost_forecast(logs: DataFrame, start=None, end=None, step: str = "1 minute") -> DataFrame:
    """Total cost so far plus sixty times the mean cost per bucket.

    The number of buckets comes from the series' bounds, so the spine is
    never materialised.
    """
    facts = response_facts(_series_input(logs, start, end))
    return _forecast(facts.select(tc.bucket("ts", step).alias("bucket"), "cost_usd"), step)


def _forecast(costs: DataFrame, step: str) -> DataFrame:
    step_us = tc.step_micros(step)
    one = costs.agg(F.min(F.unix_micros("bucket")).alias("lo"), F.max(F.unix_micros("bucket")).alias("hi"),
                    F.sum("cost_usd").alias("total_cost_usd"))
    minutes = ((F.col("hi") - F.col("lo")) / F.lit(step_us)).cast("long") + F.lit(1)
    return one.select(
        minutes.alias("minutes"), "total_cost_usd",
        (F.col("total_cost_usd") / minutes).alias("mean_cost_per_minute"),
        (F.col("total_cost_usd") + F.lit(60.0) * F.col("total_cost_usd") / minutes).alias("forecast_1h"))


def weekly_quality(logs: DataFrame, tz: str = "UTC+7", start=None, end=None) -> DataFrame:
    """Share of non-doubtful responses per week (Tuesday to closing Monday)."""
    facts = response_facts(_series_input(logs, start, end))
    week = tc.week_ending_monday(tc.local_date("ts", tz))
    agg = materialize(facts.groupBy(week.alias("week")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(doubtful_answer(F.col("answer_preview"))).alias("bad")))
    bounds = agg.agg(F.min("week").alias("lo"), F.max("week").alias("hi"))
    weeks = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week"))
    zero = F.lit(0).cast("long")
    out = weeks.join(agg, "week", "left").select(
        "week", F.coalesce("samples", zero).alias("samples"), F.coalesce("bad", zero).alias("bad"))
    return out.withColumn(
        "quality_pct",
        F.lit(100.0) - F.col("bad") / F.greatest(F.col("samples"), F.lit(1)) * F.lit(100.0))


def error_breakdown(logs: DataFrame, window: int | None = None) -> DataFrame:
    """Error-level lines per error type, most frequent first; ('none', 0) if none."""
    rows = trailing_window(logs, window).where(F.col("level") == "error")
    counts = rows.groupBy(F.coalesce(F.col("error_type"), F.lit("unknown")).alias("error_type")).agg(
        F.count(F.lit(1)).alias("count"))
    sentinel = (rows.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 0)
                .select(F.lit("none").alias("error_type"), F.lit(0).cast("long").alias("count")))
    return counts.unionByName(sentinel).orderBy(F.col("count").desc(), F.col("error_type"))


def minute_measures(logs: DataFrame, start=None, end=None, step: str = "1 minute") -> DataFrame:
    """Every panel's measures per bucket with rows, from one pass over the log.

    Percentiles and sums only see response rows because the other rows feed them null.
    """
    def of_facts(c: str) -> Column:
        return F.when(is_response_fact(), F.col(c))

    agg = _series_input(logs, start, end).groupBy(tc.bucket("ts", step).alias("bucket")).agg(
        F.count_if(F.col("event") == "request_received").alias("requests"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("level") == "error").alias("errors"),
        F.percentile(of_facts("latency_ms"), F.array(*[F.lit(p) for p in PCTS])).alias("_p"),
        F.count_if(is_response_fact()).alias("responses"),
        *[F.sum(of_facts(c)).alias(c) for c in ("latency_ms", "cost_usd", "tokens_in", "tokens_out")])
    return agg.select("*", *[F.col("_p")[i].alias(n) for i, n in enumerate(("p50", "p95", "p99"))]).drop("_p")


def _health_columns(step: str) -> list[Column | str]:
    seconds = tc.step_micros(step) / tc.MICROS_PER_SECOND
    return ["bucket", "requests", (F.col("requests") / F.lit(float(seconds))).alias("qps"), "total", "errors",
            (F.col("errors") / F.greatest(F.col("total"), F.lit(1)) * F.lit(100.0)).alias("error_pct"),
            "p50", "p95", "p99"]


def _zeros(*names: str) -> dict[str, Column]:
    return {name: F.lit(0).cast("long") for name in names}


def _health_fills() -> dict[str, Column | None]:
    return _zeros("requests", "total", "errors") | {"p50": None, "p95": None, "p99": None}


def minute_health(logs: DataFrame, start=None, end=None, step: str = "1 minute") -> DataFrame:
    """Traffic, line error rate and latency percentiles on one gap-free spine."""
    fills = _health_fills()
    agg = minute_measures(logs, start, end, step).select("bucket", *fills)
    return fill_gaps(agg, fills, step).select(*_health_columns(step))


def minute_dashboard(logs: DataFrame, start=None, end=None, step: str = "1 minute") -> DataFrame:
    """The columns of ``minute_health`` with cost, tokens and the running cost total."""
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    fills = _health_fills() | _zeros("tokens_in", "tokens_out") | {
        "cost_usd": F.lit(0.0), "cumulative_cost_usd": F.lit(0.0)}
    agg = minute_measures(logs, start, end, step).fillna(0.0, ["cost_usd"]).fillna(0, ["tokens_in", "tokens_out"])
    agg = materialize(agg).withColumn("cumulative_cost_usd", F.sum("cost_usd").over(before))
    filled = fill_gaps(agg.select("bucket", *fills), fills, step, carry=["cumulative_cost_usd"])
    return filled.select(*_health_columns(step), "cost_usd", "tokens_in", "tokens_out", "cumulative_cost_usd")


def minute_panels(measures: DataFrame, step: str = "1 minute") -> dict[str, DataFrame]:
    """The dashboard's minute series, each over its own range, from ``minute_measures``."""
    answered = measures.where("responses > 0")
    return {
        "traffic_qps": _traffic(measures.where("requests > 0").select("bucket", "requests"), step),
        "latency_percentiles": fill_gaps(
            answered.select("bucket", "p50", "p95", "p99"), {"p50": None, "p95": None, "p99": None}, step),
        "error_rate": _errors(measures.select("bucket", "total", "errors"), step),
        "cost_forecast": _forecast(answered, step),
        "tokens_per_minute": fill_gaps(
            answered.select("bucket", "tokens_in", "tokens_out"), _zeros("tokens_in", "tokens_out"), step),
    }


def peak_concurrency(logs: DataFrame) -> DataFrame:
    """The greatest number of successful requests in flight at once, per hour of their start.

    A request runs from ``latency_ms`` before its log line up to that line. The number in
    flight changes only at starts and ends. These are summed per instant and numbered on
    from the total of earlier minutes, so each task holds the instants of single minutes.
    """
    sent = logs.where((F.col("event") == "response_sent") & F.col("ts").isNotNull()
                      & (F.col("latency_ms") > 0)).distinct()
    end = F.unix_micros("ts")
    change = F.explode(F.array(F.struct((end - F.col("latency_ms") * 1000).alias("at"), F.lit(1).alias("by")),
                               F.struct(end.alias("at"), F.lit(-1).alias("by"))))
    instants = materialize(
        sent.select(change.alias("c")).groupBy("c.at").agg(
            F.sum("c.by").alias("change"), F.count_if(F.col("c.by") > 0).alias("started"))
        .withColumn("minute", tc.floor_micros(F.col("at"), tc.MICROS_PER_MINUTE)))
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = instants.groupBy("minute").agg(F.sum("change").alias("net")).select(
        "minute", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("carried"))
    so_far = F.sum("change").over(Window.partitionBy("minute").orderBy("at"))
    best = F.max(F.struct("in_flight", (-F.col("at")).alias("before")))
    return (instants.withColumn("so_far", so_far).join(carried, "minute").where("started > 0")
            .withColumn("in_flight", F.col("carried") + F.col("so_far"))
            .groupBy(F.timestamp_micros(tc.floor_micros(F.col("at"), tc.MICROS_PER_HOUR)).alias("hour"))
            .agg(F.sum("started").alias("started"), best.alias("best"))
            .select("hour", "started", F.col("best.in_flight").alias("peak"),
                    F.timestamp_micros(-F.col("best.before")).alias("peak_at")))


def pad_to_now(series: DataFrame, as_of, step: str = "1 minute",
               fills: dict[str, Column] | None = None, last: DataFrame | None = None) -> DataFrame:
    """Append idle buckets after the series' last bucket through ``as_of``.

    ``as_of`` is a timestamp value, or a one-row DataFrame with an ``as_of``
    column (for a "now" derived from data); the clock is never read.
    Nothing is added to an empty series or one that already reaches it.
    ``last`` may give the series' last bucket as a one-row frame (column
    ``_last``), so a long series is not generated twice.
    """
    fills = fills or {"requests": F.lit(0).cast("long"), "qps": F.lit(0.0)}
    if isinstance(as_of, DataFrame):
        now = as_of.select(F.col("as_of").cast("timestamp").alias("as_of"))
    else:
        now = series.sparkSession.range(1).select(F.lit(as_of).cast("timestamp").alias("as_of"))
    step_secs = tc.step_micros(step) // tc.MICROS_PER_SECOND
    last = series.agg(F.max("bucket").alias("_last")) if last is None else last
    bounds = last.crossJoin(now).select(
        (F.col("_last") + F.make_dt_interval(secs=F.lit(step_secs))).alias("lo"),
        tc.bucket(F.col("as_of"), step).alias("hi"))
    empty = series.where(F.lit(False)).select("bucket", *fills)
    padding = fill_gaps(empty, fills, step, bounds=bounds)
    return series.unionByName(padding.select(*series.columns))


def panel_breaches(latency: DataFrame, errors: DataFrame, quality: DataFrame,
                   latency_ms: float = 3000, error_pct: float = 1, quality_pct: float = 95) -> DataFrame:
    """Mark buckets beyond the reference lines drawn on the dashboard."""
    lat = latency.select(F.lit("latency").alias("panel"), "bucket", F.lit(None).cast("date").alias("week"),
                         F.col("p95").alias("value"),
                         F.coalesce(F.col("p95") > F.lit(latency_ms), F.lit(False)).alias("breach"))
    err = errors.select(F.lit("errors").alias("panel"), "bucket", F.lit(None).cast("date").alias("week"),
                        F.col("error_pct").alias("value"),
                        (F.col("error_pct") > F.lit(error_pct)).alias("breach"))
    qual = quality.select(F.lit("quality").alias("panel"), F.lit(None).cast("timestamp").alias("bucket"),
                          "week", F.col("quality_pct").alias("value"),
                          (F.col("quality_pct") < F.lit(quality_pct)).alias("breach"))
    return lat.unionByName(err).unionByName(qual)


def window_summary(measures: DataFrame, weeks: DataFrame) -> DataFrame:
    """Headline figures of a dashboard window, from its minute measures and weekly quality.

    Requests, error lines, mean response latency (0 if none) and the latest
    week's quality percentage (100 if none).
    """
    head = measures.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("requests", "errors", "responses", "latency_ms")])
    latest = weeks.agg(F.max_by("quality_pct", "week").alias("q"))
    return head.crossJoin(latest).select(
        "requests", F.col("errors").alias("error_lines"),
        F.coalesce(F.try_divide("latency_ms", "responses"), F.lit(0.0)).alias("mean_latency_ms"),
        F.coalesce(F.col("q"), F.lit(100.0)).alias("latest_quality_pct"))
