"""Structured Streaming versions of the live jobs.

Every job reads its table as a stream of files, keeps its progress in a
checkpoint under its output folder and writes each micro-batch with a
retry-safe pattern: either rows keyed by the batch id (a retried batch
overwrites its own folder) or an append that skips keys already stored.
No job uses a watermark, so a row that arrives late still counts in its
own minute; the state kept per aggregate is one row per minute or hour,
not per event. ``availableNow`` runs process what has arrived and stop;
a later run with the same output folder continues from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from chatlens.functions import timecols as tc
from chatlens.operators import alert_runs as N
from chatlens.operators import alerts as A
from chatlens.operators import metrics as M
from chatlens.operators import raw_logs as R
from chatlens.operators import requests as Q
from chatlens.operators import sketches as K
from chatlens.operators.logs import is_response_fact, usable_id
from chatlens.operators.traces import classify_failed_stage
from chatlens.plans.raw_logs import store_ingested
from chatlens.plans.requests import store_requests
from chatlens.session import new_subdir, store
from chatlens.sources.stored import DayTable, read_stored
from chatlens.sources.tables import SCHEMAS, read_table_stream


def _source(spark: SparkSession, root: str, name: str, max_files: int | None) -> DataFrame:
    return read_table_stream(spark, root, name, max_files)


def run_available(stream: DataFrame, out: str, handler, mode: str = "append") -> None:
    """Process everything that has arrived, then stop (resumable)."""
    query = (stream.writeStream.outputMode(mode).foreachBatch(handler)
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def write_batch(frame: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a retried batch replaces its own folder."""
    frame.write.mode("overwrite").option("compression", "zstd").parquet(f"{path}/batch_id={batch_id}")


def _read(spark: SparkSession, path: str, empty: DataFrame) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return empty.withColumn("batch_id", F.lit(None).cast("int"))


def _empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


# Raw log lines -> scrubbed, typed log rows -----------------------------------

def stream_scrubbed_logs(spark: SparkSession, root: str, out: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Parse, scrub and store raw log lines as they arrive.

    Kept rows are appended to ``<out>/logs`` partitioned by UTC date and
    rejected lines to ``<out>/quarantine``; a line already stored is never
    written again, so restarts and re-delivered lines add no duplicates.
    """
    out = out or new_subdir(spark, "stream-scrubbed-logs")

    def handle(batch: DataFrame, batch_id: int) -> None:
        store_ingested(*R.scrubbed_log_lines(batch), out)

    run_available(_source(spark, root, "raw_log_lines", max_files), out, handle)
    empty, _ = R.scrubbed_log_lines(_empty(spark, "raw_log_lines"))
    stored = read_stored(spark, f"{out}/logs")
    return empty if stored is None else stored.select(*R.SCRUBBED_COLUMNS)


# Chat requests -> accepted / quarantine -------------------------------------

def stream_request_intake(spark: SparkSession, root: str, out: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Validate chat requests as they arrive and route them by validity."""
    out = out or new_subdir(spark, "stream-request-intake")

    def handle(batch: DataFrame, batch_id: int) -> None:
        store_requests(store(Q.parse_requests(batch), "parsed-requests"), out)

    run_available(_source(spark, root, "chat_requests", max_files), out, handle)
    empty = Q.parse_requests(_empty(spark, "chat_requests"))
    result = empty
    for name in ("accepted", "quarantine"):
        if (stored := read_stored(spark, f"{out}/{name}")) is not None:
            result = result.unionByName(stored.select(*empty.columns))
    return result


# Event log -> minute panels --------------------------------------------------

PANEL_COLUMNS = ["bucket", "requests", "total", "errors", "error_pct", "p50", "p95", "p99", "cost_usd",
                 "tokens_in", "tokens_out"]


def _panel_aggregate(logs: DataFrame) -> DataFrame:
    fact = is_response_fact()
    return logs.where(F.col("ts").isNotNull()).groupBy(tc.bucket("ts", "1 minute").alias("bucket")).agg(
        F.count_if(F.col("event") == "request_received").alias("requests"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("level") == "error").alias("errors"),
        F.percentile(F.when(fact, F.col("latency_ms")), F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99))).alias("pcts"),
        F.sum(F.when(fact, F.col("cost_usd"))).alias("cost_usd"),
        F.sum(F.when(fact, F.col("tokens_in"))).alias("tokens_in"),
        F.sum(F.when(fact, F.col("tokens_out"))).alias("tokens_out"))


def _panel_rows(agg: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("long")
    return agg.select(
        "bucket", "requests", "total", "errors",
        (F.col("errors") / F.greatest(F.col("total"), F.lit(1)) * F.lit(100.0)).alias("error_pct"),
        *[F.col("pcts")[i].alias(n) for i, n in enumerate(("p50", "p95", "p99"))],
        F.coalesce("cost_usd", F.lit(0.0)).alias("cost_usd"),
        F.coalesce("tokens_in", zero).alias("tokens_in"), F.coalesce("tokens_out", zero).alias("tokens_out"))


def minute_panels(logs: DataFrame) -> DataFrame:
    """Batch form of the live panels: one row per minute holding any timed row."""
    return _panel_rows(_panel_aggregate(logs))


def stream_minute_panels(spark: SparkSession, root: str, out: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Keep per-minute traffic, error, latency, cost and token panels current.

    The stream aggregates per minute in update mode; each micro-batch merges
    the minutes it changed into the stored table, whose other days stay as they are.
    """
    out = out or new_subdir(spark, "stream-minute-panels")
    minutes = DayTable(f"{out}/minutes", ["bucket"], F.to_date("bucket"),
                       _panel_aggregate(_empty(spark, "service_logs")))
    run_available(_panel_aggregate(_source(spark, root, "service_logs", max_files)), out, minutes.update, "update")
    return _panel_rows(minutes.read(spark)).select(*PANEL_COLUMNS)


# Event log -> latency percentiles of hours and days --------------------------

def stream_latency_percentiles(spark: SparkSession, root: str, out: str | None = None,
                               max_files: int | None = None) -> DataFrame:
    """Keep latency percentiles of hours and days current, within 1% of each value.

    The stream stores how many responses of each minute fall into each latency bin.
    Hours and days are added up from those counts, so no response is read again.
    """
    out = out or new_subdir(spark, "stream-latency-percentiles")
    minutes = DayTable(f"{out}/minutes", ["bucket", "bin"], F.to_date("bucket"),
                       K.latency_counts(_empty(spark, "service_logs")))
    run_available(K.latency_counts(_source(spark, root, "service_logs", max_files)), out, minutes.update, "update")
    return K.latency_by_period(minutes.read(spark))


# Event log -> lifetime snapshot ---------------------------------------------

def _snapshot_keys(logs: DataFrame) -> DataFrame:
    return M.snapshot_keys(logs)


def snapshot_from_keys(keys: DataFrame) -> DataFrame:
    return M.snapshot_from_keys(keys)


def stream_snapshot(spark: SparkSession, root: str, out: str | None = None,
                    max_files: int | None = None) -> DataFrame:
    """Keep the lifetime metrics current; each batch stores the snapshot so far.

    The stream keeps one state row per distinct latency and error type
    (complete mode), from which every batch recomputes the snapshot.
    """
    out = out or new_subdir(spark, "stream-snapshot")
    path = f"{out}/snapshots"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(snapshot_from_keys(batch), path, batch_id)

    run_available(_snapshot_keys(_source(spark, root, "service_logs", max_files)), out, handle, "complete")
    empty = snapshot_from_keys(_snapshot_keys(_empty(spark, "service_logs")))
    stored = _read(spark, path, empty)
    last = stored.agg(F.max("batch_id").alias("_b"))
    return stored.join(last, stored["batch_id"] == last["_b"]).select(*empty.columns)


# Event log -> failed traces within a time bound ------------------------------

def bounded_failed_traces(failures: DataFrame, arrivals: DataFrame, bound_minutes: int = 10) -> DataFrame:
    """Failures paired with same-id arrivals at most ``bound_minutes`` earlier."""
    a = arrivals.select(F.col("correlation_id").alias("_aid"), F.col("ts").alias("arrival_ts"))
    bound = F.make_dt_interval(mins=F.lit(bound_minutes))
    cond = ((F.col("correlation_id") == F.col("_aid")) & (F.col("arrival_ts") >= F.col("ts") - bound)
            & (F.col("arrival_ts") <= F.col("ts")))
    joined = failures.join(a, cond, "left")
    latency = F.coalesce(tc.millis_between(F.col("ts"), F.col("arrival_ts")), F.lit(0).cast("long"))
    return joined.select("correlation_id", "ts", "arrival_ts", latency.alias("latency_ms"), "error_type",
                         "detail", "stage")


def _failures(logs: DataFrame) -> DataFrame:
    return classify_failed_stage(logs.where((F.col("event") == "request_failed") & F.col("ts").isNotNull()))


def _arrivals(logs: DataFrame) -> DataFrame:
    return logs.where((F.col("event") == "request_received") & F.col("ts").isNotNull()
                      & F.col("correlation_id").isNotNull()).select("correlation_id", "ts")


def failed_traces_bounded(logs: DataFrame, bound_minutes: int = 10) -> DataFrame:
    """Batch definition of the streamed failed traces."""
    return bounded_failed_traces(_failures(logs), _arrivals(logs), bound_minutes)


def _hour_of(ts: str = "ts"):
    return tc.floor_micros(F.unix_micros(F.col(ts)), tc.MICROS_PER_HOUR)


def _hour_of_time(time):
    return tc.floor_micros(F.unix_micros(F.lit(time)), tc.MICROS_PER_HOUR)


def _hours(frame: DataFrame, shift_from: int, shift_to: int) -> list[int]:
    """Distinct hour keys of ``frame``'s rows, widened by whole hours."""
    hours = [r.hour for r in frame.select("hour").distinct().collect()]
    step = tc.MICROS_PER_HOUR
    return sorted({h + k * step for h in hours for k in range(shift_from, shift_to + 1)})


def stream_failed_traces(spark: SparkSession, root: str, out: str | None = None, bound_minutes: int = 10,
                         max_files: int | None = None) -> DataFrame:
    """Pair failed requests with their arrival lines as events stream in.

    Failures and arrivals are stored by batch and hour. Each batch emits the
    pairs its new rows complete to ``<out>/pairs``: new failures with stored
    arrivals up to ``bound_minutes`` earlier, and older failures with new
    arrivals; only the hours those rows can reach are read. Unpaired failures
    go to ``<out>/unmatched`` once their bound has passed by the stream's latest
    event time, late ones at once. An arrival that comes later still pairs, and
    the pair then replaces the unmatched row (see ``read_failed_traces``). The
    returned result has the failures that still wait for their bound, too.
    """
    out = out or new_subdir(spark, "stream-failed-traces")
    fpath, apath, hpath = f"{out}/failures", f"{out}/arrivals", f"{out}/horizon"
    logs0 = _empty(spark, "service_logs")
    f_schema = _failures(logs0).withColumn("hour", _hour_of()).schema
    a_schema = _arrivals(logs0).withColumn("hour", _hour_of()).schema
    stored_f = T.StructType(f_schema.fields + [T.StructField("batch_id", T.IntegerType())])
    stored_a = T.StructType(a_schema.fields + [T.StructField("batch_id", T.IntegerType())])
    h_schema = T.StructType([T.StructField("now", T.TimestampType()), T.StructField("batch_id", T.IntegerType())])
    reach = -(-bound_minutes // 60)
    bound = F.make_dt_interval(mins=F.lit(bound_minutes))

    def pairs_of(failures: DataFrame, arrivals: DataFrame) -> DataFrame:
        return bounded_failed_traces(failures.drop("hour", "batch_id"), arrivals.drop("hour", "batch_id"),
                                     bound_minutes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _failures(batch).withColumn("hour", _hour_of()).write.mode("overwrite").option("compression", "zstd") \
            .partitionBy("hour") \
            .parquet(f"{fpath}/batch_id={batch_id}")
        _arrivals(batch).withColumn("hour", _hour_of()).write.mode("overwrite").option("compression", "zstd") \
            .partitionBy("hour") \
            .parquet(f"{apath}/batch_id={batch_id}")
        new_f = spark.read.schema(f_schema).parquet(f"{fpath}/batch_id={batch_id}")
        new_a = spark.read.schema(a_schema).parquet(f"{apath}/batch_id={batch_id}")
        all_f = spark.read.schema(stored_f).parquet(fpath)
        all_a = spark.read.schema(stored_a).parquet(apath)
        arrivals_near = all_a.where(F.col("hour").isin(_hours(new_f, -reach, 0)))
        failures_near = all_f.where((F.col("batch_id") < batch_id) & F.col("hour").isin(_hours(new_a, 0, reach)))
        pairs = (pairs_of(new_f, arrivals_near).where(F.col("arrival_ts").isNotNull())
                 .unionByName(pairs_of(failures_near, new_a).where(F.col("arrival_ts").isNotNull())))
        write_batch(pairs, f"{out}/pairs", batch_id)

        # The stream's event-time horizon is the latest ts seen so far.
        prev_now = (_read(spark, hpath, spark.createDataFrame([], h_schema).drop("batch_id"))
                    .where(F.col("batch_id") < batch_id).agg(F.max("now")).collect()[0][0])
        batch_now = new_f.select("ts").unionByName(new_a.select("ts")).agg(F.max("ts")).collect()[0][0]
        now = max([t for t in (prev_now, batch_now) if t is not None], default=None)
        write_batch(spark.range(1).select(F.lit(now).cast("timestamp").alias("now")), hpath, batch_id)
        window = spark.range(1).select(F.lit(prev_now).cast("timestamp").alias("p"),
                                       F.lit(now).cast("timestamp").alias("n"))
        # New failures whose bound has passed, and older ones whose bound ended
        # in (prev_now, now]; the hour range prunes the stored partitions.
        older = (all_f.where(F.col("batch_id") < batch_id).crossJoin(F.broadcast(window))
                 .where((F.col("ts") + bound > F.col("p")) & (F.col("hour") <= _hour_of("n"))
                        & (F.col("hour") >= _hour_of("p") - F.lit((reach + 1) * tc.MICROS_PER_HOUR))))
        due = (new_f.crossJoin(F.broadcast(window)).select(*f_schema.names, "n")
               .unionByName(older.select(*f_schema.names, "n")).where(F.col("ts") + bound <= F.col("n")).drop("n"))
        near = all_a.where(F.col("hour").isin(_hours(due, -reach, 0)))
        write_batch(pairs_of(due, near).where(F.col("arrival_ts").isNull()), f"{out}/unmatched", batch_id)

    run_available(_source(spark, root, "service_logs", max_files), out, handle)
    nothing = pairs_of(spark.createDataFrame([], f_schema), spark.createDataFrame([], a_schema))
    now = _read(spark, hpath, spark.createDataFrame([], h_schema).drop("batch_id")).agg(F.max("now")).first()[0]
    if now is None:
        return nothing
    waiting = spark.read.schema(stored_f).parquet(fpath).where(
        (F.col("hour") >= _hour_of_time(now) - F.lit((reach + 1) * tc.MICROS_PER_HOUR))
        & (F.col("ts") + bound > F.lit(now)))
    return read_failed_traces(spark, out, pairs_of(waiting, spark.createDataFrame([], a_schema)))


def read_failed_traces(spark: SparkSession, out: str, waiting: DataFrame) -> DataFrame:
    """Stored pairs, and unmatched or ``waiting`` failures that no arrival has paired with since."""
    pairs = _read(spark, f"{out}/pairs", waiting).select(*waiting.columns)
    alone = _read(spark, f"{out}/unmatched", waiting).select(*waiting.columns).unionByName(waiting)
    return pairs.unionByName(alone.join(pairs.select("correlation_id", "ts").distinct(), ["correlation_id", "ts"],
                                        "left_anti").select(*waiting.columns))


# Event log -> alert episodes --------------------------------------------------

def _minute_stream_aggregate(logs: DataFrame) -> DataFrame:
    return logs.where(F.col("ts").isNotNull()).groupBy(A.minute_index("ts").alias("m")).agg(
        *A.minute_aggregates(is_response_fact()))


def stream_alerts(spark: SparkSession, root: str, out: str | None = None,
                  max_files: int | None = None) -> DataFrame:
    """Evaluate the four alert rules as minutes close and revise on late rows.

    Per-minute rule inputs are aggregated in update mode and upserted by
    minute. Each day keeps its runs of breaching minutes, and a batch judges
    only the days that its minutes can change. From the runs it writes the
    full episode set, the episodes that started, fired or resolved since the
    previous batch and each rule's current state (ok, pending, firing or
    resolved).
    """
    out = out or new_subdir(spark, "stream-alerts")
    epath, cpath = f"{out}/episodes", f"{out}/changes"
    stored_minutes = DayTable(f"{out}/minutes", ["m"], N.day_number(),
                              _minute_stream_aggregate(_empty(spark, "service_logs")))
    # A day is one row here, so a file holds about a month.
    stored_runs = DayTable(f"{out}/runs", ["day_no"], F.floor(F.col("day_no") / 32), spark.createDataFrame([], N.DAY_ROWS))
    empty_e = N.episodes_of(N.joined_runs(stored_runs.empty))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = store(batch, "minutes")
        stored_minutes.update(batch, batch_id)
        fact = F.when(F.col("facts") > 0, F.col("m"))
        new = batch.agg(F.collect_set(N.day_number()).alias("days"), F.min(fact).alias("first")).first()
        known = stored_runs.read(spark, before=batch_id).agg(F.min("first_fact")).first()[0]
        changed, first = set(new.days), min((m for m in (known, new.first) if m is not None), default=None)
        if known is not None and first < known:
            # The cost rule begins 25 hours after the first response, which is now an earlier one.
            changed.add(known // N.DAY)
        if changed:
            judged = N.days_to_judge(changed)
            minutes = stored_minutes.read(spark, N.days_to_read(judged))
            stored_runs.update(N.runs_by_day(minutes, judged, first), batch_id)
        runs = N.joined_runs(stored_runs.read(spark)).checkpoint()
        current = N.episodes_of(runs)
        write_batch(current, epath, batch_id)
        stored = _read(spark, epath, empty_e)
        previous = stored.where(F.col("batch_id") < batch_id)
        last = previous.agg(F.max("batch_id").alias("_b"))
        before = previous.join(last, previous["batch_id"] == last["_b"]).select(*empty_e.columns)
        write_batch(current.exceptAll(before), cpath, batch_id)
        write_batch(N.states_of(runs), f"{out}/states", batch_id)

    run_available(_minute_stream_aggregate(_source(spark, root, "service_logs", max_files)), out, handle, "update")
    stored = _read(spark, epath, empty_e)
    last = stored.agg(F.max("batch_id").alias("_b"))
    return stored.join(last, stored["batch_id"] == last["_b"]).select(*empty_e.columns)


def alerts_from_logs(logs: DataFrame) -> DataFrame:
    """Batch definition of the streamed alerts: the four rules' episodes."""
    return A.all_alerts(logs)


# Event log -> approximate distinct ids per hour -------------------------------

def _hourly_ids(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    cid = F.when(usable_id("correlation_id"), F.col("correlation_id"))
    return logs.where(F.col("ts").isNotNull()).groupBy(tc.bucket("ts", "1 hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.approx_count_distinct(cid, rsd).alias("ids"))


def hourly_distinct_ids(logs: DataFrame) -> DataFrame:
    """Batch form: exact lines and approximate distinct usable ids per hour."""
    return _hourly_ids(logs)


def stream_distinct_ids_approx(spark: SparkSession, root: str, out: str | None = None,
                               max_files: int | None = None) -> DataFrame:
    """Approximate distinct correlation ids per hour, kept current from the stream."""
    out = out or new_subdir(spark, "stream-distinct-ids")
    hours = DayTable(f"{out}/hours", ["hour"], F.to_date("hour"), _hourly_ids(_empty(spark, "service_logs")))
    run_available(_hourly_ids(_source(spark, root, "service_logs", max_files)), out, hours.update, "update")
    return hours.read(spark)
