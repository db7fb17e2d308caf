"""Row-level selections over the structured event log.

All operators take and return DataFrames with the event-log columns
(``chatlens.sources.tables.SERVICE_LOGS``) and keep repeated lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from chatlens.functions import timecols as tc
from chatlens.session import store
from chatlens.sources.tables import LOG_COLUMNS, SERVICE_LOGS

# Severity order of log levels, lowest first.
LEVELS = ["debug", "info", "warning", "error", "critical"]

# Correlation ids that stand for "no id" in the log.
MISSING_IDS = ["", "MISSING"]


def usable_id(col: Column | str) -> Column:
    """True when a correlation id is present and not a placeholder."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~c.isin(*MISSING_IDS)


def restrict_time(logs: DataFrame, start=None, end=None) -> DataFrame:
    """Keep rows with non-null ts in [start, end); either bound may be None."""
    cond = F.col("ts").isNotNull()
    if start is not None:
        cond = cond & (F.col("ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col("ts") < F.lit(end).cast("timestamp"))
    return logs.where(cond)


def response_facts(logs: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Successful responses whose latency, token and cost measures are all set.

    The input of every latency, cost, token and quality series. A null
    feature is reported as 'unknown'. ``extra`` adds more columns of the
    log row.
    """
    return (
        logs.where(
            (F.col("event") == "response_sent") & F.col("ts").isNotNull()
            & F.col("latency_ms").isNotNull() & F.col("tokens_in").isNotNull()
            & F.col("tokens_out").isNotNull() & F.col("cost_usd").isNotNull())
        .select(
            "ts", "correlation_id", "user_id_hash", "session_id",
            F.coalesce(F.col("feature"), F.lit("unknown")).alias("feature"),
            "model", "latency_ms", "tokens_in", "tokens_out", "cost_usd",
            "quality_score",
            F.col("spans.retrieval").alias("retrieval_ms"),
            F.col("payload.answer_preview").alias("answer_preview"),
            *extra,
        )
    )


def is_response_fact() -> Column:
    """The response_facts condition as a column, for conditional aggregates."""
    return ((F.col("event") == "response_sent") & F.col("ts").isNotNull()
            & F.col("latency_ms").isNotNull() & F.col("tokens_in").isNotNull()
            & F.col("tokens_out").isNotNull() & F.col("cost_usd").isNotNull())


def select_events(logs: DataFrame, events: Sequence[str] = ("response_sent",),
                  levels: Sequence[str] = ()) -> DataFrame:
    """Rows whose event is one of ``events`` and, if given, level one of ``levels``."""
    cond = F.col("event").isin(*events)
    if levels:
        cond = cond & F.col("level").isin(*levels)
    return logs.where(cond)


def filter_min_level(logs: DataFrame, min_level: str = "info") -> DataFrame:
    """Rows whose level is a known level at or above ``min_level``."""
    if min_level not in LEVELS:
        raise ValueError(f"unknown level {min_level!r}")
    keep = LEVELS[LEVELS.index(min_level):]
    return logs.where(F.col("level").isin(*keep))


def trailing_window(logs: DataFrame, minutes: int | None = 60) -> DataFrame:
    """Rows with ts at or after (latest ts in the data - ``minutes``).

    The anchor is the data's own latest timestamp, never the clock, so a
    refresh over the same data always gives the same rows. ``None`` keeps
    every row with a timestamp. The latest time is fetched first, so that the
    bound is a plain value that the scan can skip files and row groups by.
    """
    timed = logs.where(F.col("ts").isNotNull())
    if minutes is None:
        return timed
    latest = logs.agg(F.unix_micros(F.max("ts"))).first()[0]
    if latest is None:
        return timed
    return timed.where(F.col("ts") >= F.timestamp_micros(F.lit(latest - minutes * tc.MICROS_PER_MINUTE)))


TIE_BREAK_COLUMNS = ["level", "service", "env", "user_id_hash", "session_id", "feature", "model",
                     "latency_ms", "tokens_in", "tokens_out", "cost_usd", "quality_score", "error_type",
                     "tool_name", "duration_ms", "payload.message_preview", "payload.answer_preview",
                     "payload.detail", "payload.name", "payload.tracing_enabled", "spans.parse",
                     "spans.retrieval", "spans.llm_call", "spans.quality_check", "spans.post_process",
                     "spans.total"]


def ordered_logs(logs: DataFrame) -> DataFrame:
    """Timed rows numbered from 1 in (ts, correlation_id, event) order."""
    timed = logs.where(F.col("ts").isNotNull())
    order = [F.col("ts").asc(), F.col("correlation_id").asc_nulls_first(),
             F.col("event").asc_nulls_first()]
    # Rows tied on all three keys may come in any order; the other scalar
    # columns only make reruns agree.
    order += [F.col(c).asc_nulls_first() for c in TIE_BREAK_COLUMNS]
    numbered = number_in_order(timed, order, "position")
    return numbered.select("position", *LOG_COLUMNS)


def dedupe_log_events(logs: DataFrame) -> DataFrame:
    """One row per distinct log line with the number of copies that arrived.

    Most lines are distinct, so counting before the shuffle would only collect a task's
    whole input in memory. Lines are dealt out first, by all columns but the fractions,
    whose equal values (0.0 and -0.0) may be stored differently.
    """
    exact = [f.name for f in SERVICE_LOGS.fields if f.dataType != DoubleType()]
    return logs.repartition(*exact).groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def flag_slow_retrieval(logs: DataFrame, limit_ms: int = 2000) -> DataFrame:
    """Responses whose retrieval stage took more than ``limit_ms``."""
    return (logs.where((F.col("event") == "response_sent")
                       & (F.col("spans.retrieval") > F.lit(limit_ms)))
            .select("ts", "correlation_id", "feature",
                    F.col("spans.retrieval").alias("retrieval_ms")))


def flag_cost_spikes(logs: DataFrame, limit_tokens: int = 200) -> DataFrame:
    """Responses whose output token count exceeds ``limit_tokens``."""
    return (logs.where((F.col("event") == "response_sent")
                       & (F.col("tokens_out") > F.lit(limit_tokens)))
            .select("ts", "correlation_id", "feature", "model", "tokens_out",
                    "cost_usd"))


def enrich_log_context(logs: DataFrame,
                       fields: Sequence[str] = ("user_id_hash", "session_id",
                                                "feature", "model", "env"),
                       default_env: str = "dev") -> DataFrame:
    """Fill null request context from the request's arrival lines.

    Per correlation id and field, the value comes from the earliest
    ``request_received`` line that has one (ties: smallest value). The
    context table has one row per id and is pre-aggregated before the
    shuffle, so a hot id costs one row, and the join back is an equi-join on
    the id that cannot fan out.
    """
    arrivals = logs.where((F.col("event") == "request_received") & usable_id("correlation_id"))
    ctx = arrivals.groupBy(F.col("correlation_id").alias("_ctx_id")).agg(*[
        F.min_by(F.col(f), F.when(F.col(f).isNotNull(),
                                  F.struct(F.col("ts").isNull(), F.col("ts"), F.col(f))))
        .alias(f"_ctx_{f}")
        for f in fields
    ])
    # Rows without a usable id skip the join: at scale they could be a hot
    # key (null, '' or 'MISSING') that would land on one reducer.
    usable = logs.where(usable_id("correlation_id"))
    other = logs.where(~F.coalesce(usable_id("correlation_id"), F.lit(False)))
    joined = usable.join(ctx, F.col("correlation_id") == F.col("_ctx_id"), "left")
    filled = {f: F.coalesce(F.col(f), F.col(f"_ctx_{f}")) for f in fields}
    plain = {f: F.col(f) for f in fields}
    if "env" in filled:
        filled["env"] = F.coalesce(filled["env"], F.lit(default_env))
        plain["env"] = F.coalesce(F.col("env"), F.lit(default_env))
    return (joined.select(*[filled.get(c, F.col(c)).alias(c) for c in LOG_COLUMNS])
            .unionByName(other.select(*[plain.get(c, F.col(c)).alias(c) for c in LOG_COLUMNS])))


def enrich_recent_context(logs: DataFrame, within_minutes: int = 10,
                          fields: Sequence[str] = ("user_id_hash", "session_id",
                                                   "feature", "model", "env"),
                          default_env: str = "dev") -> DataFrame:
    """Fill null request context from the latest arrival line, at most ``within_minutes`` earlier.

    Short correlation ids are used again after a while. Here a later request
    never gets the context of an earlier one: all fields come from the same
    arrival, even where that has none to give. Arrivals of one id at the same
    moment count as one, with the smallest value per field. Rows without a
    timestamp or a usable id only get ``default_env``.

    The rows of an id are cut into blocks as long as the time bound, and each
    arrival is also copied into the next block. An id that stands in much of
    the log is thus spread over many tasks.
    """
    bound = within_minutes * tc.MICROS_PER_MINUTE
    keyed = usable_id("correlation_id") & F.col("ts").isNotNull()
    lines = logs.where(keyed).withColumn("_at", F.unix_micros("ts")).withColumn(
        "_block", F.floor(F.col("_at") / F.lit(bound)))
    arrivals = (lines.where(F.col("event") == "request_received")
                .groupBy("correlation_id", "_block", "_at").agg(*[F.min(f).alias(f) for f in fields])
                .select("correlation_id", "_at", F.struct("_at", *fields).alias("_arrival"),
                        F.explode(F.array(F.col("_block"), F.col("_block") + 1)).alias("_block")))
    so_far = (Window.partitionBy("correlation_id", "_block").orderBy("_at")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (lines.withColumn("_line", F.lit(True)).unionByName(arrivals, allowMissingColumns=True)
              .withColumn("_latest", F.last("_arrival", ignorenulls=True).over(so_far))
              .where("_line"))
    near = F.col("_latest._at") >= F.col("_at") - F.lit(bound)
    filled = {f: F.coalesce(F.col(f), F.when(near, F.col(f"_latest.{f}"))) for f in fields}
    result = (placed.select(*[filled.get(c, F.col(c)).alias(c) for c in LOG_COLUMNS])
              .unionByName(logs.where(~keyed).select(*LOG_COLUMNS)))
    return result.withColumn("env", F.coalesce("env", F.lit(default_env)))


def number_in_order(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Number rows from 1 in ``order`` without funnelling them through one task.

    The rows are sorted by ranges and stored once, each with its task and its place
    there. What remains is to add how many rows the tasks before it wrote, which is one
    number per task. A moment with very many rows is split like any other range.
    """
    placed = store(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "ordered")
    # The upper bits of the id are the task, the lower 33 the place in its output.
    placed = placed.withColumn("_task", F.shiftright("_at", 33))
    sizes = placed.groupBy("_task").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("_task", (F.sum("_n").over(Window.orderBy("_task")) - F.col("_n")).alias("_before"))
    return (placed.join(F.broadcast(before), "_task")
            .withColumn(name, F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
            .drop("_at", "_task", "_before"))
