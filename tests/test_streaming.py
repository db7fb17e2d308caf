"""Streams equal their batch definitions, across a restart and with late rows."""

import datetime as dt
import math
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from chatlens.operators import metrics as M
from chatlens.operators import requests as Q
from chatlens.operators import sketches
from chatlens.operators.logs import response_facts
from chatlens.sources.tables import LOG_COLUMNS, SCHEMAS
from chatlens.streaming import jobs
from tests.oracle import norm, same_rows


def split_table(src_root, dst_root, name, parts, seed=7):
    """Write ``name`` as ``parts`` files in shuffled row order (rows arrive late)."""
    table = pq.read_table(f"{src_root}/{name}.parquet")
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    shuffled = table.take(pa.array(order))
    folder = f"{dst_root}/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    size = math.ceil(table.num_rows / parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{i:04d}.parquet"
        paths.append((path, shuffled.slice(i * size, size)))
    return paths


def run_in_two_steps(tmp_path, src_root, name, job, **kw):
    root = str(tmp_path / "root")
    out = str(tmp_path / "out")
    pending = split_table(src_root, root, name, 4)
    for path, chunk in pending[:2]:
        pq.write_table(chunk, path)
    job(root=root, out=out, max_files=1, **kw)
    for path, chunk in pending[2:]:
        pq.write_table(chunk, path)
    return job(root=root, out=out, max_files=1, **kw)


def rows(df):
    return [tuple(norm(v) for v in tuple(r)) for r in df.collect()]


def test_minute_panels_stream_equals_batch(spark, sf0001, tmp_path):
    got = run_in_two_steps(tmp_path, sf0001, "service_logs",
                           lambda **kw: jobs.stream_minute_panels(spark, **kw))
    want = jobs.minute_panels(spark.read.parquet(f"{sf0001}/service_logs.parquet"))
    assert same_rows(rows(got), rows(want.select(*got.columns))) and got.count() > 100


def test_latency_percentiles_of_periods(spark, sf0001, tmp_path):
    found = run_in_two_steps(tmp_path, sf0001, "service_logs",
                             lambda **kw: jobs.stream_latency_percentiles(spark, **kw)).collect()
    latencies = {}
    for r in response_facts(spark.read.parquet(f"{sf0001}/service_logs.parquet")).select(
            F.date_format("ts", "yyyy-MM-dd HH").alias("hour"), "latency_ms").collect():
        latencies.setdefault(("1 hour", r.hour), []).append(r.latency_ms)
        latencies.setdefault(("1 day", r.hour[:10] + " 00"), []).append(r.latency_ms)
    assert len(found) == len(latencies) > 20
    for r in found:
        values = sorted(latencies[r.period, f"{r.bucket:%Y-%m-%d %H}"])
        assert r.n == len(values)
        for percent, got in ((50, r.p50), (95, r.p95), (99, r.p99)):
            exact = values[-(-len(values) * percent // 100) - 1]
            assert abs(got - exact) <= 0.0100001 * abs(exact)


def test_latency_bins_rise_with_the_value(spark):
    values = [-10 ** 6, -7, -1, 0, 1, 2, 3, 99, 100, 30_000, 10 ** 10]
    rows = (spark.createDataFrame([(v,) for v in values], "v long").withColumn("bin", sketches.latency_bin(F.col("v")))
            .withColumn("back", sketches.bin_latency(F.col("bin"))).orderBy("v").collect())
    assert [r.bin for r in rows] == sorted({r.bin for r in rows})
    assert all(abs(r.back - r.v) <= 0.0100001 * abs(r.v) for r in rows)


def test_snapshot_stream_equals_batch(spark, sf0001, tmp_path):
    got = run_in_two_steps(tmp_path, sf0001, "service_logs", lambda **kw: jobs.stream_snapshot(spark, **kw))
    want = M.metrics_snapshot(spark.read.parquet(f"{sf0001}/service_logs.parquet"))
    assert rows(got) == rows(want)


def test_failed_traces_stream_equals_batch(spark, sf0001, tmp_path):
    got = run_in_two_steps(tmp_path, sf0001, "service_logs", lambda **kw: jobs.stream_failed_traces(spark, **kw))
    want = jobs.failed_traces_bounded(spark.read.parquet(f"{sf0001}/service_logs.parquet"))
    assert same_rows(rows(got), rows(want)) and rows(got)
    latest = spark.read.parquet(f"{sf0001}/service_logs.parquet").agg(F.max("ts")).collect()[0][0]
    final_unmatched = {(r.correlation_id, r.ts) for r in got.where("arrival_ts is null").collect()
                       if r.ts + dt.timedelta(minutes=10) <= latest}
    unmatched = spark.read.parquet(str(tmp_path / "out" / "unmatched")).collect()
    assert final_unmatched <= {(r.correlation_id, r.ts) for r in unmatched}


def test_late_failures_and_arrivals(spark, tmp_path):
    root, out = str(tmp_path / "root"), str(tmp_path / "out")

    def arrive(*lines):
        made = [(dt.datetime.fromisoformat(t), event, cid) for t, event, cid in lines]
        logs = spark.createDataFrame(made, "ts timestamp, event string, correlation_id string")
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["service_logs"] if f.name not in logs.columns]
        logs.select("*", *missing).select(*LOG_COLUMNS).coalesce(1).write.mode("append").parquet(f"{root}/service_logs.parquet")
        found = jobs.stream_failed_traces(spark, root, out=out)
        everything = spark.read.parquet(f"{root}/service_logs.parquet")
        assert same_rows(rows(found), rows(jobs.failed_traces_bounded(everything)))
        return {(r.correlation_id, r.arrival_ts is not None) for r in found.collect()}

    failed, received = "request_failed", "request_received"
    assert arrive(("2026-03-02 10:00:00", failed, "a"), ("2026-03-02 12:00:00", failed, "b")) == {("a", False), ("b", False)}
    # A late failure is reported at once, though the stream's time has passed it long ago.
    arrive(("2026-03-02 09:00:00", failed, "c"), ("2100-01-01 00:00:00", received, "z"))
    assert "c" in {r.correlation_id for r in spark.read.parquet(f"{out}/unmatched").collect()}
    # A late arrival replaces it, and a stray time in the future stops nothing.
    assert arrive(("2026-03-02 08:59:00", received, "c"), ("2026-03-02 13:00:00", failed, "d"),
                  ("2026-03-02 13:00:00", failed, None)) == {
        ("a", False), ("b", False), ("c", True), ("d", False), (None, False)}


def test_alerts_stream_equals_batch(spark, sf0001, tmp_path):
    got = run_in_two_steps(tmp_path, sf0001, "service_logs", lambda **kw: jobs.stream_alerts(spark, **kw))
    want = jobs.alerts_from_logs(spark.read.parquet(f"{sf0001}/service_logs.parquet"))
    assert same_rows(rows(got), rows(want)) and rows(want)


def _made_minutes(spark, minutes):
    """Made-up measures: minute -> (failed, ok, cost, p95)."""
    rows = [(m, failed, ok, ok, cost if ok else None, 0.9 * ok, ok, p95 if ok else None)
            for m, (failed, ok, cost, p95) in sorted(minutes.items())]
    return spark.createDataFrame(rows, "m long, failed long, ok long, facts long, cost double, q_sum double, "
                                       "q_n long, p95 double")


def test_distinct_ids_stream_within_bound(spark, sf0001, tmp_path):
    got = run_in_two_steps(tmp_path, sf0001, "service_logs",
                           lambda **kw: jobs.stream_distinct_ids_approx(spark, **kw))
    logs = spark.read.parquet(f"{sf0001}/service_logs.parquet").where("ts is not null")
    usable = F.when(F.col("correlation_id").isNotNull() & ~F.col("correlation_id").isin("", "MISSING"),
                    F.col("correlation_id"))
    exact = {r.hour: (r.lines, r.ids) for r in logs.groupBy(F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct(usable).alias("ids")).collect()}
    result = {r.hour: (r.lines, r.ids) for r in got.collect()}
    assert set(result) == set(exact)
    # Merged sketches equal the sketch of all rows, so the stream equals the batch form.
    batch = {r.hour: (r.lines, r.ids) for r in jobs.hourly_distinct_ids(
        spark.read.parquet(f"{sf0001}/service_logs.parquet")).collect()}
    assert result == batch
    for hour, (lines, ids) in result.items():
        assert lines == exact[hour][0]
        assert abs(ids - exact[hour][1]) <= 0.05 * exact[hour][1]


def test_request_intake_stream_equals_batch(spark, sf0001, tmp_path):
    got = run_in_two_steps(tmp_path, sf0001, "chat_requests", lambda **kw: jobs.stream_request_intake(spark, **kw))
    want = Q.parse_requests(spark.read.parquet(f"{sf0001}/chat_requests.parquet"))
    assert same_rows(rows(got), rows(want)) and got.count() == 300
