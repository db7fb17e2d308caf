import pytest
from pyspark.sql import functions as F

from chatlens.operators import logs as L
from chatlens.operators import traces
from chatlens.plans import logs
from chatlens.plans.reference_sql import load
from chatlens.sources.tables import SCHEMAS, SERVICE_LOGS
from tests.oracle import assert_same

WITH_SQL = ["trailing_window", "select_events", "filter_min_level", "ordered_logs", "dedupe_log_events",
            "flag_slow_retrieval", "flag_cost_spikes", "enrich_log_context", "enrich_recent_context", "rank_percentiles",
            "metrics_snapshot", "session_usage", "top_users_by_cost", "daily_cost", "usage_by_feature_model",
            "price_requests", "flag_doubtful_answers", "classify_failed_stage", "failed_traces",
            "trace_catalog", "select_trace", "span_details", "slowest_traces",
            "request_outcome_reconciliation", "alert_high_latency", "alert_high_error_rate",
            "alert_quality_drop", "alert_cost_spike", "slo_report", "error_budget_remaining",
            "incident_intervals", "tag_incident_requests", "incident_impact_summary",
            "before_after_comparison", "stage_latency_share", "failures_by_cause", "quality_drift",
            "low_quality_traces", "incident_root_cause", "failure_fingerprints"]

# Results that are legitimately empty on the small tables.
MAY_BE_EMPTY = {"alert_high_latency", "alert_high_error_rate", "alert_quality_drop"}


def test_cost_by_model_daily(spark, sf0001):
    got = assert_same(logs.cost_by_model_daily(spark, sf0001), load("cost_by_model_daily"), sf0001)
    assert got
    shares = {}
    for row in got:
        shares[row[0]] = shares.get(row[0], 0) + (row[-1] or 0)
    assert all(abs(v - 100) < 1e-6 for v in shares.values())


def test_scrub_logs_matches_python_rules(spark, sf001):
    import pyarrow.parquet as pq
    from tests.test_requests import py_redact
    rows = pq.read_table(f"{sf001}/service_logs.parquet").to_pylist()
    fields = ["message_preview", "answer_preview", "detail", "name"]
    want = []
    for r in rows:
        p = r["payload"]
        want.append((py_redact(r["event"])[0] if r["event"] is not None else None,
                     None if p is None else tuple(py_redact(p[f])[0] if p[f] is not None else None for f in fields),
                     r["session_id"]))
    got = [(r.event, None if r.payload is None else tuple(r.payload[f] for f in fields), r.session_id)
           for r in logs.scrub_logs(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert any("[REDACTED_" in (v or "") for _, p, _ in got if p for v in p)


ODD = ["dedupe_log_events", "enrich_log_context", "enrich_recent_context", "request_outcome_reconciliation", "session_usage",
       "failed_traces", "metrics_snapshot", "incident_intervals", "ordered_logs", "trace_catalog",
       "rank_percentiles", "low_quality_traces", "quality_drift", "incident_impact_summary",
       "incident_root_cause", "failure_fingerprints"]


def test_requests_that_share_an_id_keep_their_own_context(spark):
    # Made-up log lines for the test.
    lines = [("10:00:00", "request_received", "id", "ann", "chat"), ("10:00:02", "response_sent", "id", None, None),
             ("10:09:59", "request_received", "id", "bob", None), ("10:10:01", "response_sent", "id", None, None),
             ("10:19:59", "tool_called", "id", None, None), ("10:20:00", "tool_called", "id", None, None),
             ("09:59:59", "tool_called", "id", None, None), ("10:00:01", "tool_called", "", None, None),
             (None, "tool_called", "id", None, None)]
    rows = [(t and f"2026-03-02 {t}", *rest) for t, *rest in lines]
    made = spark.createDataFrame(rows, "ts string, event string, correlation_id string, user_id_hash string, feature string")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["service_logs"] if f.name not in made.columns]
    made = made.withColumn("ts", F.to_timestamp("ts")).select("*", *missing)
    found = {(r.at, r.correlation_id): (r.user_id_hash, r.feature, r.env) for r in
             L.enrich_recent_context(made).withColumn("at", F.date_format("ts", "HH:mm:ss")).collect()}
    assert found == {
        ("10:00:00", "id"): ("ann", "chat", "dev"), ("10:00:02", "id"): ("ann", "chat", "dev"),
        ("10:09:59", "id"): ("bob", None, "dev"), ("10:10:01", "id"): ("bob", None, "dev"),
        ("10:19:59", "id"): ("bob", None, "dev"), ("10:20:00", "id"): (None, None, "dev"),
        ("09:59:59", "id"): (None, None, "dev"), ("10:00:01", ""): (None, None, "dev"), (None, "id"): (None, None, "dev")}


def test_error_budget_burn_rate(spark, sf0001, sf001):
    got = assert_same(logs.error_budget_burn_rate(spark, sf0001), load("error_budget_burn_rate"), sf0001)
    assert got
    assert assert_same(logs.error_budget_burn_rate(spark, sf001), load("error_budget_burn_rate"), sf001)


def test_before_after_with_explicit_cutoff(spark, sf001):
    cutoff = "2026-03-16 00:00:00"
    sql = load("before_after_comparison").replace("SELECT max(started_at) AS c FROM intervals",
                                                  f"SELECT TIMESTAMP '{cutoff}' AS c")
    got = assert_same(logs.before_after_comparison(spark, sf001, cutoff=cutoff), sql, sf001)
    assert all(row[1] > 1000 for row in got)
    spanned = logs.before_after_comparison(spark, sf001, cutoff=cutoff, span_minutes=60).collect()
    full = {r.period: r for r in logs.before_after_comparison(spark, sf001, cutoff=cutoff).collect()}
    assert all(r.requests <= full[r.period].requests for r in spanned)


def test_division_by_zero_cost_and_null_cutoff(spark, sf0001):
    from chatlens.operators import incidents, metrics
    logs = spark.read.parquet(f"{sf0001}/service_logs.parquet")
    free = logs.withColumn("cost_usd", F.when(F.col("cost_usd").isNotNull(), 0.0))
    assert all(r.share_pct is None for r in metrics.top_users_by_cost(free).collect())
    sides = incidents.before_after_comparison(logs, None).collect()
    assert [r.requests for r in sides] == [0, 0]


def test_trailing_window_bounds_the_scan(spark, sf0001):
    from chatlens.operators.logs import trailing_window
    plan = trailing_window(spark.read.parquet(f"{sf0001}/service_logs.parquet"), 30)._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(ts," in plan


def test_numbers_have_no_gaps_around_a_crowded_moment(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id")).alias("at"), F.hash("id").alias("h"))
    numbered = L.number_in_order(rows.repartition(6), [F.col("at"), F.col("h")], "n").collect()
    assert [r.n for r in sorted(numbered, key=lambda r: (r["at"], r.h))] == list(range(1, 5001))
    assert L.number_in_order(rows.limit(0), [F.col("at")], "n").count() == 0


def test_a_trace_by_number_is_its_catalog_entry(spark, sf0001):
    catalog = logs.trace_catalog(spark, sf0001).orderBy("entry_no").collect()
    for entry_no in (1, len(catalog)):
        assert tuple(logs.select_trace(spark, sf0001, entry_no).first()) == tuple(catalog[entry_no - 1])[1:]
    assert logs.select_trace(spark, sf0001, len(catalog) + 1).count() == 0


def test_failures_without_an_id_pair_with_all_their_arrivals(spark):
    made = [("request_failed", "", i) for i in range(40)] + [("request_received", "", 100), ("request_received", "", 101),
                                                            ("request_failed", None, 1), ("request_received", None, 1)]
    rows = spark.createDataFrame(made, "event string, correlation_id string, s int")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["service_logs"] if f.name not in (*rows.columns, "ts")]
    table = rows.select("event", "correlation_id", F.timestamp_seconds("s").alias("ts"), *missing)
    found = traces.failed_traces(table)
    assert found.where("arrival_ts is not null").count() == 80 and found.count() == 81


def test_copies_are_counted_after_the_shuffle(spark, capsys):
    row = {"event": "response_sent", "level": "info"}
    lines = spark.createDataFrame([row | {"cost_usd": c} for c in (0.0, -0.0, 1.5)] + [row] * 2, SERVICE_LOGS)
    found = L.dedupe_log_events(lines)
    assert sorted((r.cost_usd or 0, r.copies) for r in found.collect()) == [(0, 2), (0, 2), (1.5, 1)]
    capsys.readouterr()
    lines.transform(L.dedupe_log_events).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")
