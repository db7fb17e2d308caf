"""Plan and partitioning invariants of the event-log jobs."""

import pytest

from chatlens.plans import dashboard, logs
from tests.oracle import rows_of_spark, same_rows

JOBS = [dashboard.minute_health, dashboard.weekly_quality, dashboard.cumulative_cost, logs.metrics_snapshot,
        logs.rank_percentiles, logs.session_usage, logs.failed_traces, logs.trace_catalog,
        logs.alert_cost_spike, logs.slo_report, logs.incident_impact_summary, logs.scrub_logs,
        logs.enrich_log_context, logs.quality_drift, logs.usage_by_feature_model]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_event_log_plans_run_without_python(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for marker in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonUDF"):
        assert marker not in plan


@pytest.mark.parametrize("job", [dashboard.minute_health, logs.ordered_logs, logs.trace_catalog,
                                 logs.alert_cost_spike, logs.tag_incident_requests, logs.metrics_snapshot],
                         ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partitioning(spark, sf0001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows_of_spark(job(spark, sf0001))
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        b = rows_of_spark(job(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert same_rows(a, b) and a
