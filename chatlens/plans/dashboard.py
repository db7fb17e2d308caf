"""Dashboard jobs over the stored event log (``service_logs`` under a root).

Each function takes a SparkSession and the root folder of the tables and
returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators import logs as L
from chatlens.operators import series as S
from chatlens.session import materialize, new_subdir
from chatlens.sources.tables import read_table


def service_logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "service_logs")


def response_facts(spark, root):
    """Successful responses with usable measures."""
    return L.response_facts(service_logs(spark, root))


def traffic_qps(spark, root, start=None, end=None):
    """Arrivals per minute and requests per second, idle minutes included."""
    return S.traffic_qps(service_logs(spark, root), start, end)


def latency_percentiles(spark, root, start=None, end=None):
    """Interpolated p50/p95/p99 latency per minute."""
    return S.latency_percentiles(service_logs(spark, root), start, end)


def error_rate(spark, root, start=None, end=None):
    """Lines, error lines and error percentage per minute."""
    return S.error_rate(service_logs(spark, root), start, end)


def error_breakdown(spark, root, window=None):
    """Error lines per error type, most frequent first."""
    return S.error_breakdown(service_logs(spark, root), window)


def cost_per_minute(spark, root, start=None, end=None):
    """Cost of successful responses per minute."""
    return S.cost_per_minute(service_logs(spark, root), start, end)


def tokens_per_minute(spark, root, start=None, end=None):
    """Input and output tokens per minute."""
    return S.tokens_per_minute(service_logs(spark, root), start, end)


def cumulative_cost(spark, root, start=None, end=None):
    """Running cost total per minute."""
    return S.cumulative_cost(service_logs(spark, root), start, end)


def cost_forecast(spark, root, start=None, end=None):
    """Next hour's projected spend."""
    return S.cost_forecast(service_logs(spark, root), start, end)


def weekly_quality(spark, root, tz="UTC+7"):
    """Weekly share of non-doubtful answers."""
    return S.weekly_quality(service_logs(spark, root), tz)


def minute_health(spark, root, start=None, end=None):
    """Traffic, error rate and latency percentiles on one minute spine."""
    return S.minute_health(service_logs(spark, root), start, end)


def pad_to_now(spark, root, as_of=None):
    """Traffic series padded with idle minutes through ``as_of``.

    Without ``as_of`` the series is padded to the latest timestamp in the
    log, so the job never reads the clock.
    """
    from chatlens.functions import timecols as tc
    logs = service_logs(spark, root)
    arrival = (F.col("event") == "request_received") & F.col("ts").isNotNull()
    # One pass finds both the series' last minute and the log's latest time.
    ends = materialize(logs.agg(F.max(F.when(arrival, tc.bucket("ts", "1 minute"))).alias("_last"),
                                F.max("ts").alias("as_of")))
    return S.pad_to_now(S.traffic_qps(logs), ends if as_of is None else as_of, last=ends.select("_last"))


def panel_breaches(spark, root, tz="UTC+7", start=None, end=None):
    """Buckets beyond the dashboard's reference lines, for rows with ts in [start, end)."""
    logs = service_logs(spark, root)
    return S.panel_breaches(S.latency_percentiles(logs, start, end), S.error_rate(logs, start, end),
                            S.weekly_quality(logs, tz, start, end))


def peak_concurrency(spark, root):
    """The most successful requests in flight at once, per hour."""
    return S.peak_concurrency(service_logs(spark, root))


def dashboard_refresh(spark, root, window=None, out=None, tz="UTC+7"):
    """Refresh the dashboard over a trailing window of ``window`` minutes.

    Writes the traffic, latency, error-rate, error-breakdown, cost-forecast,
    token and weekly-quality series of the window as Parquet tables under
    ``out`` (a fresh folder in the shared folder by default) and returns the
    headline row: requests, error lines, mean latency, latest weekly quality.
    """
    logs = service_logs(spark, root)
    rows = L.trailing_window(logs, window)
    target = out or new_subdir(spark, "dashboard")
    # All minute panels and the headline come from one pass over the log.
    measures = materialize(S.minute_measures(rows))
    weeks = materialize(S.weekly_quality(rows, tz))
    panels = S.minute_panels(measures) | {"error_breakdown": S.error_breakdown(rows), "weekly_quality": weeks}
    for name, frame in panels.items():
        frame.write.mode("overwrite").option("compression", "zstd").parquet(f"{target}/{name}")
    return S.window_summary(measures, weeks)
