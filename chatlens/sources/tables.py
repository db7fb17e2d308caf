"""Readers for the stored tables of a chat service.

Every table is a Parquet dataset named ``<name>.parquet`` under one root
folder (a path or URI). Readers pass explicit schemas so that a job never
infers types from data and column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SPANS_TYPE = T.StructType([
    T.StructField(name, T.LongType())
    for name in ("parse", "retrieval", "llm_call", "quality_check",
                 "post_process", "total")
])

PAYLOAD_TYPE = T.StructType([
    T.StructField("message_preview", T.StringType()),
    T.StructField("answer_preview", T.StringType()),
    T.StructField("detail", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("tracing_enabled", T.BooleanType()),
])

# The structured event log: one row per log line.
SERVICE_LOGS = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("level", T.StringType()),
    T.StructField("service", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("correlation_id", T.StringType()),
    T.StructField("env", T.StringType()),
    T.StructField("user_id_hash", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("latency_ms", T.LongType()),
    T.StructField("tokens_in", T.LongType()),
    T.StructField("tokens_out", T.LongType()),
    T.StructField("cost_usd", T.DoubleType()),
    T.StructField("quality_score", T.DoubleType()),
    T.StructField("error_type", T.StringType()),
    T.StructField("tool_name", T.StringType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("spans", SPANS_TYPE),
    T.StructField("payload", PAYLOAD_TYPE),
])

LOG_COLUMNS = [f.name for f in SERVICE_LOGS.fields]

RAW_LOG_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

CHAT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("request_id_header", T.StringType()),
    T.StructField("body", T.StringType()),
])

GENERATIONS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("answer", T.StringType()),
    T.StructField("tokens_out", T.LongType()),
    T.StructField("clock_marks", T.ArrayType(T.DoubleType())),
    T.StructField("error_class", T.StringType()),
    T.StructField("error_message", T.StringType()),
])

RAG_CORPUS = T.StructType([
    T.StructField("priority", T.IntegerType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("docs", T.ArrayType(T.StringType())),
])

EXPECTED_ANSWERS = T.StructType([
    T.StructField("question", T.StringType()),
    T.StructField("must_include", T.ArrayType(T.StringType())),
])

SCHEMAS = {
    "service_logs": SERVICE_LOGS,
    "raw_log_lines": RAW_LOG_LINES,
    "chat_requests": CHAT_REQUESTS,
    "generations": GENERATIONS,
    "rag_corpus": RAG_CORPUS,
    "expected_answers": EXPECTED_ANSWERS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def stream_path(root: str, name: str) -> str:
    """A glob naming exactly one table, as a file stream source needs.

    A file source treats its path as a base folder; a character class on the
    last letter of the name turns a single-file table into a pattern that
    matches just that table, whether it is one file or a folder of parts.
    """
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table_stream(spark: SparkSession, root: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of newly arriving files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(root, name))
