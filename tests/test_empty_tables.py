"""Every job runs on empty tables and returns the documented empty results."""

import inspect

import pytest

from chatlens.plans import  requests
from chatlens.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


STREAMS = ["stream_scrubbed_logs", "stream_minute_panels", "stream_snapshot", "stream_failed_traces",
           "stream_alerts", "stream_distinct_ids_approx", "stream_request_intake", "stream_latency_percentiles"]


@pytest.mark.parametrize("name", STREAMS)
def test_stream_runs_on_empty_tables(spark, empty_root, tmp_path, name):
    from chatlens.streaming import jobs
    rows = getattr(jobs, name)(spark, empty_root, out=str(tmp_path / name)).collect()
    assert len(rows) == (1 if name == "stream_snapshot" else 0)
