"""Jobs over the stored event log (``service_logs`` under a root folder):
selections, metrics, traces, alerts, SLOs, incidents and diagnostics.

Every function takes a SparkSession and the root folder of the tables;
keyword parameters default to the service's own thresholds.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from chatlens.operators import alerts as A
from chatlens.operators import diagnostics as D
from chatlens.operators import incidents as I
from chatlens.operators import logs as L
from chatlens.operators import metrics as M
from chatlens.operators import traces as T
from chatlens.sources.tables import read_table


def _logs(spark, root):
    return read_table(spark, root, "service_logs")


def _latest_ts(spark, root, name):
    return _logs(spark, root).agg(F.max("ts").alias(name))


# Selections -------------------------------------------------------------

def trailing_window(spark, root, minutes=60):
    """Rows of the last ``minutes`` before the latest event time."""
    return L.trailing_window(_logs(spark, root), minutes)


def select_events(spark, root, events=("response_sent",), levels=()):
    """Rows of chosen event names and, optionally, levels."""
    return L.select_events(_logs(spark, root), events, levels)


def filter_min_level(spark, root, min_level="info"):
    """Rows at or above a minimum severity."""
    return L.filter_min_level(_logs(spark, root), min_level)


def ordered_logs(spark, root):
    """The timed log in time order, numbered from 1."""
    return L.ordered_logs(_logs(spark, root))


def dedupe_log_events(spark, root):
    """Distinct log lines with their copy counts."""
    return L.dedupe_log_events(_logs(spark, root))


def flag_slow_retrieval(spark, root, limit_ms=2000):
    """Responses whose retrieval took longer than ``limit_ms``."""
    return L.flag_slow_retrieval(_logs(spark, root), limit_ms)


def flag_cost_spikes(spark, root, limit_tokens=200):
    """Responses with more than ``limit_tokens`` output tokens."""
    return L.flag_cost_spikes(_logs(spark, root), limit_tokens)


def enrich_log_context(spark, root):
    """Log rows with request context filled from the arrival line."""
    return L.enrich_log_context(_logs(spark, root))


def enrich_recent_context(spark, root, within_minutes=10):
    """As ``enrich_log_context``, but only from the latest arrival within a time bound."""
    return L.enrich_recent_context(_logs(spark, root), within_minutes)


def scrub_logs(spark, root):
    """Log rows with event names and payload text redacted."""
    return D.scrub_logs(_logs(spark, root))


# Metrics ----------------------------------------------------------------

def rank_percentiles(spark, root, by=("feature",)):
    """Exact rank-based latency percentiles per group."""
    return M.rank_percentiles(_logs(spark, root), list(by))


def metrics_snapshot(spark, root):
    """Lifetime service metrics."""
    return M.metrics_snapshot(_logs(spark, root))


def approx_latency_percentiles(spark, root):
    """Approximate hourly latency percentiles."""
    return M.approx_latency_percentiles(_logs(spark, root))


def daily_active_users_approx(spark, root):
    """Approximate distinct users and sessions per day."""
    return M.daily_active_users_approx(_logs(spark, root))


def session_usage(spark, root):
    """Per-session requests, outcomes, span, tokens and cost."""
    return M.session_usage(_logs(spark, root))


def top_users_by_cost(spark, root, k=10):
    """The ``k`` users with the highest spend."""
    return M.top_users_by_cost(_logs(spark, root), k)


def daily_cost(spark, root, tz="UTC+7", budget=2.5):
    """Spend per local day against the budget."""
    return M.daily_cost(_logs(spark, root), tz, budget)


def usage_by_feature_model(spark, root, window=None):
    """Cost and tokens by feature and model with subtotals."""
    return M.usage_by_feature_model(_logs(spark, root), window)


def cost_by_model_daily(spark, root, tz="UTC+7"):
    """Spend and tokens per local day and model."""
    return M.cost_by_model_daily(_logs(spark, root), tz)


def price_requests(spark, root, in_price=3, out_price=15):
    """Re-priced responses with a flag where the logged cost disagrees."""
    return M.price_requests(_logs(spark, root), in_price, out_price)


def flag_doubtful_answers(spark, root):
    """Responses whose answer preview looks doubtful."""
    return M.flag_doubtful_answers(_logs(spark, root))


# Traces -----------------------------------------------------------------

def classify_failed_stage(spark, root):
    """Failed requests with the blamed pipeline stage."""
    return T.classify_failed_stage(_logs(spark, root))


def failed_traces(spark, root, window=None):
    """Failures paired with their arrival lines."""
    return T.failed_traces(_logs(spark, root), window)


def trace_catalog(spark, root, window=None):
    """Every viewable trace, successes then failures."""
    return T.trace_catalog(_logs(spark, root), window)


def trace_waterfall(spark, root, window=None):
    """Stage bars of every catalog trace."""
    return T.trace_waterfall(_logs(spark, root), window)


def span_details(spark, root):
    """One wide row of stage durations per successful trace."""
    return T.span_details(_logs(spark, root))


def select_trace(spark, root, entry_no=None, window=None):
    """One trace: by entry number, else the latest failure, else the latest success."""
    return T.select_trace(_logs(spark, root), entry_no, window)


def slowest_traces(spark, root, k=10, minutes=60):
    """The slowest successful requests of the trailing window."""
    return T.slowest_traces(_logs(spark, root), k, minutes)


def request_outcome_reconciliation(spark, root):
    """Arrivals, outcomes and anomalies per correlation id."""
    return D.request_outcome_reconciliation(_logs(spark, root))


# Alerts and objectives ---------------------------------------------------

def alert_high_latency(spark, root, threshold=5000, hold=30):
    """Episodes of per-minute p95 latency above the threshold."""
    return A.alert_high_latency(_logs(spark, root), threshold, hold)


def alert_high_error_rate(spark, root, threshold=5, hold=5):
    """Episodes of per-minute failed share above the threshold."""
    return A.alert_high_error_rate(_logs(spark, root), threshold, hold)


def alert_cost_spike(spark, root, factor=2.0, hold=15):
    """Episodes of trailing-hour spend above its baseline."""
    return A.alert_cost_spike(_logs(spark, root), factor, hold)


def alert_quality_drop(spark, root, threshold=0.8, hold=15):
    """Episodes of per-minute mean quality below the threshold."""
    return A.alert_quality_drop(_logs(spark, root), threshold, hold)


def slo_report(spark, root, as_of=None):
    """Attainment of the four objectives over the 28 days up to ``as_of``.

    Without ``as_of`` the window ends at the log's latest event time.
    """
    return A.slo_report(_logs(spark, root), as_of if as_of is not None else _latest_ts(spark, root, "as_of"))


def error_budget_remaining(spark, root, as_of=None):
    """Error budget left per objective."""
    return A.error_budget_remaining(slo_report(spark, root, as_of))


def error_budget_burn_rate(spark, root):
    """Hourly burn rate of each objective's error budget over 1 h and 6 h."""
    return A.error_budget_burn_rate(_logs(spark, root))


# Incidents and diagnostics ------------------------------------------------

def incident_intervals(spark, root, out=None, known=I.KNOWN_INCIDENTS):
    """Active intervals per incident of the ``known`` names.

    Toggles naming an unknown incident are rejected and reported to
    ``<out>/rejected_toggles`` (a fresh folder in the shared folder by
    default).
    """
    from chatlens.session import new_subdir
    logs = _logs(spark, root)
    target = out or new_subdir(spark, "incidents")
    I.rejected_toggles(logs, known).write.mode("overwrite").option("compression", "zstd") \
        .parquet(f"{target}/rejected_toggles")
    return I.incident_intervals(logs, known)


def tag_incident_requests(spark, root):
    """Arrivals with the incidents active at their time."""
    return I.tag_incident_requests(_logs(spark, root))


def incident_impact_summary(spark, root):
    """Traffic, failures, latency and cost inside each incident and outside all."""
    return I.incident_impact_summary(_logs(spark, root))


def before_after_comparison(spark, root, cutoff=None, span_minutes=None):
    """Latency, errors and cost before and after ``cutoff``.

    Without ``cutoff`` the latest incident start in the log is used.
    """
    logs = _logs(spark, root)
    if cutoff is None:
        cutoff = I.incident_intervals(logs).agg(F.max("started_at").alias("cutoff"))
    return I.before_after_comparison(logs, cutoff, span_minutes)


def incident_root_cause(spark, root):
    """The slowed stage, leading error and token growth of each incident."""
    return I.incident_root_cause(_logs(spark, root))


def backtest_alert_rules(spark, root):
    """What the four alert rules caught of the logged incidents, and their false alarms."""
    logs = _logs(spark, root)
    return A.backtest_alert_rules(A.all_alerts(logs), I.incident_intervals(logs))


def failure_fingerprints(spark, root):
    """Distinct problems among failed requests, with their reach."""
    return D.failure_fingerprints(_logs(spark, root))


def stage_latency_share(spark, root, window=None):
    """Time per pipeline stage and the dominant stage."""
    return D.stage_latency_share(_logs(spark, root), window)


def failures_by_cause(spark, root, window=None):
    """Failures by cause, stage and error type."""
    return D.failures_by_cause(_logs(spark, root), window)


def quality_drift(spark, root):
    """Quality and prompt size per feature across deploy periods."""
    return D.quality_drift(_logs(spark, root))


def low_quality_traces(spark, root, threshold=0.8):
    """Low-quality responses whose request also logged errors."""
    return D.low_quality_traces(_logs(spark, root), threshold)
