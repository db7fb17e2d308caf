"""Hand-derived cases: a seven-event log, alert runs and percentile examples."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from chatlens.operators import logs as L
from chatlens.operators import metrics as M
from chatlens.operators import series as S
from chatlens.operators import traces as T
from chatlens.sources.tables import SERVICE_LOGS

DAY = dt.datetime(2024, 1, 1)


def at(h, m, s, ms=0):
    return DAY + dt.timedelta(hours=h, minutes=m, seconds=s, milliseconds=ms)


def log_row(ts, level, event, cid, service="api", latency=None, tin=None, tout=None, cost=None,
            quality=None, error=None, duration=None, spans=None, preview=None, detail=None):
    span_row = None
    if spans is not None:
        full = {"parse": 0, "retrieval": 0, "llm_call": 0, "quality_check": 0, "post_process": 0}
        full.update(spans)
        full["total"] = latency
        span_row = full
    payload = {"message_preview": None, "answer_preview": preview, "detail": detail, "name": None,
               "tracing_enabled": None}
    return {"ts": ts, "level": level, "service": service, "event": event, "correlation_id": cid,
            "env": "dev", "user_id_hash": "0123456789ab", "session_id": "s1", "feature": "qa",
            "model": "m1", "latency_ms": latency, "tokens_in": tin, "tokens_out": tout, "cost_usd": cost,
            "quality_score": quality, "error_type": error, "tool_name": None, "duration_ms": duration,
            "spans": span_row, "payload": payload}


# A made-up seven-event log: a fast success, a slow-retrieval success and a tool failure.
SEVEN = [
    log_row(at(0, 0, 10), "info", "request_received", "req-0000000a"),
    log_row(at(0, 0, 10, 150), "info", "response_sent", "req-0000000a", latency=150, tin=30, tout=100,
            cost=0.00159, quality=0.9, spans={"llm_call": 150}, preview="Fine"),
    log_row(at(0, 0, 20), "info", "request_received", "req-0000000b"),
    log_row(at(0, 0, 22, 500), "error", "rag_slow", "req-0000000b", service=None, error="rag_slow", duration=2500),
    log_row(at(0, 0, 22, 650), "info", "response_sent", "req-0000000b", latency=2650, tin=40, tout=120,
            cost=0.00192, quality=0.8, spans={"retrieval": 2500, "llm_call": 150}, preview="I am not sure"),
    log_row(at(0, 2, 5), "info", "request_received", "req-0000000c"),
    log_row(at(0, 2, 5, 12), "error", "request_failed", "req-0000000c", error="tool_fail",
            detail="Vector store timeout"),
]


@pytest.fixture(scope="module")
def seven(spark):
    return spark.createDataFrame(SEVEN, SERVICE_LOGS)


def test_panels(seven):
    traffic = [(r.requests, r.qps) for r in S.traffic_qps(seven).orderBy("bucket").collect()]
    assert traffic == [(2, 2 / 60), (0, 0.0), (1, 1 / 60)]
    lat = S.latency_percentiles(seven).collect()
    assert [(r.p50, r.p95, r.p99) for r in lat] == [(1400.0, 2525.0, 2625.0)]
    err = [(r.total, r.errors, r.error_pct) for r in S.error_rate(seven).orderBy("bucket").collect()]
    assert err == [(5, 1, 20.0), (0, 0, 0.0), (2, 1, 50.0)]
    assert {(r.error_type, r["count"]) for r in S.error_breakdown(seven).collect()} == {("rag_slow", 1), ("tool_fail", 1)}
    tok = S.tokens_per_minute(seven).collect()
    assert [(r.tokens_in, r.tokens_out) for r in tok] == [(70, 220)]
    cost = S.cumulative_cost(seven).collect()
    assert [round(r.cumulative_cost_usd, 5) for r in cost] == [0.00351]
    fc = S.cost_forecast(seven).collect()[0]
    assert fc.minutes == 1 and round(fc.forecast_1h, 5) == 0.21411
    wk = S.weekly_quality(seven).collect()
    assert [(r.week, r.quality_pct) for r in wk] == [(dt.date(2024, 1, 1), 50.0)]
    head = S.window_summary(S.minute_measures(seven), S.weekly_quality(seven)).collect()[0]
    assert (head.requests, head.error_lines, head.mean_latency_ms, head.latest_quality_pct) == (3, 2, 1400.0, 50.0)


def test_snapshot_and_traces(seven):
    snap = M.metrics_snapshot(seven).collect()[0]
    assert snap.traffic == 2 and (snap.latency_p50, snap.latency_p95, snap.latency_p99) == (2650.0,) * 3
    assert snap.total_cost_usd == 0.0035 and snap.error_breakdown == {"tool_fail": 1}
    failed = T.failed_traces(seven).collect()
    assert [(r.correlation_id, r.latency_ms, r.stage) for r in failed] == [("req-0000000c", 12, "Retrieval")]
    bars = T.trace_waterfall(seven).where(F.col("correlation_id") == "req-0000000b").orderBy("position").collect()
    assert [(r.stage, r.offset_ms, r.duration_ms) for r in bars] == [
        ("parse", 0, 0), ("retrieval", 0, 2500), ("llm_call", 2500, 150)]
    fail_bar = T.trace_waterfall(seven).where(F.col("status") == "failed").collect()
    assert [(r.stage, r.offset_ms, r.duration_ms) for r in fail_bar] == [("Retrieval", 0, 12)]


def test_failure_without_arrival_has_zero_latency(spark, seven):
    lone = spark.createDataFrame([r for r in SEVEN if r["event"] != "request_received"], SERVICE_LOGS)
    assert [r.latency_ms for r in T.failed_traces(lone).collect()] == [0]


def raw_lines(spark, rows):
    lines = []
    for i, r in enumerate(rows):
        obj = {k: (v.isoformat() + "Z" if isinstance(v, dt.datetime) else v) for k, v in r.items()
               if v is not None and k not in ("spans", "payload")}
        if r["service"] is None:
            obj.pop("service", None)
        lines.append(("logs/a.jsonl", i + 1, json.dumps(obj)))
    lines.append(("logs/a.jsonl", 100, ""))
    lines.append(("logs/a.jsonl", 101, '{"ts": "2024-01-01T00:00:00Z", "level": '))
    return spark.createDataFrame(lines, "source_file string, line_no long, value string")


def error_minutes(spark, pattern):
    """One failed and one ok request per breaching minute, ok only otherwise."""
    rows = []
    for minute, breach in enumerate(pattern):
        ts = at(1, minute, 0)
        rows.append(log_row(ts, "info", "response_sent", f"req-{minute:08x}", latency=100, tin=1, tout=1,
                            cost=0.0, quality=0.9))
        if breach is None:
            rows.pop()
        elif breach:
            rows.append(log_row(ts, "error", "request_failed", f"req-f{minute:07x}", error="X"))
    return spark.createDataFrame(rows, SERVICE_LOGS)


@pytest.mark.parametrize("values,p,expected", [
    ([100, 200, 300, 400], 50, 200.0), ([100, 200, 300, 400], 95, 400.0),
    (list(range(1, 11)), 50, 6.0), (list(range(1, 21)), 95, 20.0)])
def test_rank_percentiles(spark, values, p, expected):
    rows = [log_row(at(2, 0, i), "info", "response_sent", "r", latency=v, tin=1, tout=1, cost=0.0)
            for i, v in enumerate(values)]
    got = M.rank_percentiles(spark.createDataFrame(rows, SERVICE_LOGS)).collect()[0]
    assert got[f"p{p}"] == expected and got.n == len(values)


def test_empty_snapshot_is_zero(spark):
    snap = M.metrics_snapshot(spark.createDataFrame([], SERVICE_LOGS)).collect()[0]
    assert snap.traffic == 0 and snap.latency_p50 == 0.0 and snap.error_breakdown == {}


def test_approx_jobs_within_bounds(spark, sf001):
    logs = spark.read.parquet(f"{sf001}/service_logs.parquet")
    facts = L.response_facts(logs)
    approx = {r.bucket: r for r in M.approx_latency_percentiles(logs).collect()}
    exact = {}
    for r in facts.select(F.date_trunc("hour", "ts").alias("b"), "latency_ms").collect():
        exact.setdefault(r.b, []).append(r.latency_ms)
    assert set(approx) == set(exact)
    for b, values in exact.items():
        values.sort()
        n = len(values)
        assert approx[b].n == n
        for q, col in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            v = approx[b][col]
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            import math
            assert hi >= math.floor((q - 0.01) * n) and lo <= math.ceil((q + 0.01) * n)
    dau = {r.day: r for r in M.daily_active_users_approx(logs).collect()}
    exact_dau = logs.where("ts is not null").groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("user_id_hash").alias("u"),
        F.count_distinct("session_id").alias("s")).collect()
    for r in exact_dau:
        got = dau[r.day]
        assert got.lines == r.lines
        assert abs(got.users - r.u) <= 0.05 * r.u and abs(got.sessions - r.s) <= 0.05 * r.s


def test_spine_with_far_stray_timestamp(spark, seven):
    stray = spark.createDataFrame([log_row(dt.datetime(2024, 1, 9, 0, 0), "info", "request_received", "x")],
                                  SERVICE_LOGS)
    series = S.traffic_qps(seven.unionByName(stray))
    assert series.count() == 8 * 1440 + 1
    assert series.agg(F.sum("requests")).collect()[0][0] == 4
    bounded = S.traffic_qps(seven.unionByName(stray), start="2024-01-01 00:00:00", end="2024-01-02 00:00:00")
    assert bounded.count() == 3


def test_pad_to_now(spark, seven):
    series = S.traffic_qps(seven)
    padded = S.pad_to_now(series, "2024-01-01 00:05:30").orderBy("bucket").collect()
    assert [r.requests for r in padded] == [2, 0, 1, 0, 0, 0]
    assert S.pad_to_now(series, "2024-01-01 00:01:00").count() == 3


def test_line_numbers_across_file_splits(spark, tmp_path):
    from chatlens.sources.files import read_log_lines
    folder = tmp_path / "split"
    folder.mkdir()
    for f in range(3):
        # Made-up log lines whose body is their own line number.
        (folder / f"app-{f}.jsonl").write_text("".join('{"n": %d}\n' % i for i in range(1, 1501)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_log_lines(spark, str(folder))
        assert spark.read.text(str(folder)).rdd.getNumPartitions() > 3
        wrong = lines.where("cast(get_json_object(value, '$.n') as long) != line_no").count()
        assert lines.count() == 4500 and wrong == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
