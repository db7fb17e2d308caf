"""Jobs over chat requests and model outputs (``chat_requests``,
``generations``, ``rag_corpus`` and ``expected_answers`` under a root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions import pii
from chatlens.operators import diagnostics as D
from chatlens.operators import requests as Q
from chatlens.session import new_subdir, store
from chatlens.sources.json_text import with_json_description
from chatlens.sources.stored import append_new_keys
from chatlens.sources.tables import read_table

PARSED_COLUMNS = ["request_id", "received_at", "user_id", "session_id", "feature", "message", "valid",
                  "violations", "correlation_id", "id_from_header"]

# Requests that arrive together have ids near each other.
NEIGHBOURS = "request_id div 100000"


def _tables(spark, root, *names):
    return [read_table(spark, root, n) for n in names]


def store_requests(parsed: DataFrame, out: str) -> tuple[str, str]:
    """Append valid requests to ``<out>/accepted`` and invalid ones to ``<out>/quarantine``."""
    accepted, quarantine = f"{out}/accepted", f"{out}/quarantine"
    append_new_keys(parsed.where("valid"), accepted, ["request_id"], NEIGHBOURS)
    append_new_keys(parsed.where(~F.col("valid")), quarantine, ["request_id"], NEIGHBOURS)
    return accepted, quarantine


def ingest_chat_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate chat request bodies, route them to accepted and quarantine tables.

    Returns every request as stored, valid and invalid.
    """
    (requests,) = _tables(spark, root, "chat_requests")
    parsed = store(Q.parse_requests(requests), "parsed-requests")
    target = out or new_subdir(spark, "requests")
    accepted, quarantine = store_requests(parsed, target)
    # Read back with the known schema: a table without rows has no data files.
    reader = spark.read.schema(parsed.schema)
    return reader.parquet(accepted).unionByName(reader.parquet(quarantine)).select(*PARSED_COLUMNS)


def _message_rows(spark, root):
    (requests,) = _tables(spark, root, "chat_requests")
    rows = with_json_description(requests, "body", "_d")
    is_text = (F.col("_d.kind") == "object") & (F.try_element_at(F.col("_d.types"), F.lit("message")) == "string")
    return rows.where(is_text).select("request_id", F.try_element_at(F.col("_d.values"), F.lit("message")).alias("message"))


def redact_pii(spark, root, rules=None):
    """Chat messages with personal data redacted and the number of replacements.

    ``rules`` are (name, pattern[, ignore_case]) in the order in which they run; by
    default the service's six.
    """
    rows = _message_rows(spark, root)
    return pii.with_redaction(rows, F.col("message"), "redacted", "hits", rules).select("request_id", "redacted", "hits")


def safe_previews(spark, root):
    """The short redacted preview of each chat message."""
    rows = _message_rows(spark, root)
    return rows.select("request_id", pii.safe_preview(F.col("message")).alias("preview"))


def pseudonymize_users(spark, root):
    """Each request's user id replaced by its 12-hex-digit pseudonym."""
    (requests,) = _tables(spark, root, "chat_requests")
    rows = with_json_description(requests, "body", "_d")
    user = F.when((F.col("_d.kind") == "object") & (F.try_element_at(F.col("_d.types"), F.lit("user_id")) == "string"),
                  F.try_element_at(F.col("_d.values"), F.lit("user_id")))
    return rows.select("request_id", pii.pseudonym(user).alias("user_id_hash"))


def retrieve_by_keyword(spark, root):
    """The documents retrieved for each valid request."""
    requests, corpus = _tables(spark, root, "chat_requests", "rag_corpus")
    rows = Q.retrieve_by_keyword(Q.valid_requests(requests), corpus)
    return rows.select("request_id", "keyword", "docs")


def retrieval_hit_rate(spark, root):
    """Share of requests per feature and day whose retrieval matched a keyword."""
    requests, corpus = _tables(spark, root, "chat_requests", "rag_corpus")
    return Q.retrieval_hit_rate(requests, corpus)


def estimate_input_tokens(spark, root):
    """Prompt size and estimated input tokens per valid request."""
    requests, corpus = _tables(spark, root, "chat_requests", "rag_corpus")
    return Q.estimate_input_tokens(requests, corpus)


def score_quality(spark, root):
    """Heuristic quality score of each answered valid request."""
    requests, gens, corpus = _tables(spark, root, "chat_requests", "generations", "rag_corpus")
    return Q.score_quality(requests, gens, corpus)


def normalize_error_types(spark, root):
    """Error type of each failed model run."""
    (gens,) = _tables(spark, root, "generations")
    return Q.normalize_error_types(gens)


def stage_durations(spark, root):
    """Milliseconds per stage of each model run."""
    (gens,) = _tables(spark, root, "generations")
    return Q.stage_durations(gens)


def check_expected_answers(spark, root):
    """Answers to known questions checked against required phrases."""
    requests, gens, expected = _tables(spark, root, "chat_requests", "generations", "expected_answers")
    return Q.check_expected_answers(requests, gens, expected)


def served_requests(spark, root) -> DataFrame:
    requests, gens, corpus = _tables(spark, root, "chat_requests", "generations", "rag_corpus")
    return Q.serve_chat_requests(requests, gens, corpus)


def serve_chat_requests(spark: SparkSession, root: str, out: str | None = None, env: str = "dev") -> DataFrame:
    """Serve valid requests from their model outputs and record the telemetry.

    Quarantines invalid requests, appends each served request's log events
    to ``<out>/events`` in the event-log layout (event names and previews
    scrubbed, plus request_id and position) and its spans to
    ``<out>/spans``; reruns add nothing already stored. Returns the
    per-request results.
    """
    requests, gens, corpus = _tables(spark, root, "chat_requests", "generations", "rag_corpus")
    target = out or new_subdir(spark, "serve")
    parsed = store(Q.parse_requests(requests), "parsed-requests")
    store_requests(parsed, f"{target}/requests")
    served = store(Q.serve_valid_requests(parsed.where("valid"), gens, corpus), "served-requests")
    events = Q.request_log_events(served, env)
    log_rows = D.scrub_logs(Q.events_as_log_rows(events), keep=["request_id", "position"])
    append_new_keys(store(log_rows, "events"), f"{target}/events", ["request_id", "position"], NEIGHBOURS)
    append_new_keys(Q.trace_table(served), f"{target}/spans", ["request_id", "span_name"], NEIGHBOURS)
    return served.select(*Q.SERVED_COLUMNS)


def request_log_events(spark, root, env="dev"):
    """Ordered log events of each served request."""
    return Q.request_log_events(served_requests(spark, root), env)


def trace_table(spark, root):
    """The span table of all served requests."""
    return Q.trace_table(served_requests(spark, root))


def span_tree_paths(spark, root):
    """Root, depth and path of every span of the span table."""
    return Q.span_tree_paths(Q.trace_table(served_requests(spark, root)))


def compare_models(spark, root):
    """Quality, latency and cost of models on the questions that both answered."""
    return Q.compare_models(served_requests(spark, root))


def corpus_gap_words(spark, root):
    """Words of messages for which the corpus had no document."""
    requests, corpus = _tables(spark, root, "chat_requests", "rag_corpus")
    return Q.corpus_gap_words(requests, corpus)


def prompt_cache_savings(spark, root):
    """Spend that a cache for repeated prompts would have saved, per feature."""
    return Q.prompt_cache_savings(served_requests(spark, root))
