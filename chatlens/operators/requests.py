"""Chat request jobs: validation, retrieval, prompt size, quality, pricing,
stage timings, the served-request table and what it writes to logs and traces.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions import pii
from chatlens.functions import scoring as sc
from chatlens.session import store
from chatlens.sources.json_text import with_json_description

# Checks of a request body, in the order their names are reported.
REQUEST_FIELDS = ["user_id", "session_id", "feature", "message"]
DEFAULT_FEATURE = "qa"



def _field(d: Column, key: str) -> tuple[Column, Column, Column]:
    present = F.coalesce(F.map_contains_key(d["types"], F.lit(key)), F.lit(False))
    jtype = F.try_element_at(d["types"], F.lit(key))
    value = F.try_element_at(d["values"], F.lit(key))
    return present, jtype, value


def request_correlation_id(header: Column, request_id: Column) -> tuple[Column, Column]:
    """(correlation_id, id_from_header) for a request.

    A well-formed client id ('req-' and 8 hex digits, no '4111') is kept
    after trimming and lower-casing; otherwise the id is derived from a hash
    of the request key, so retried tasks agree, with '4111' broken up.
    """
    cleaned = F.lower(pii.strip_unicode(header))
    from_header = F.coalesce(cleaned.rlike(r"^req-[0-9a-f]{8}$") & ~cleaned.contains("4111"), F.lit(False))
    digits = F.substring(F.sha2(request_id.cast("string"), 256), 1, 8)
    derived = F.concat(F.lit("req-"), F.regexp_replace(digits, F.lit("4111"), F.lit("4110")))
    return F.when(from_header, cleaned).otherwise(derived), from_header


def parse_requests(requests: DataFrame) -> DataFrame:
    """Validate raw chat request bodies against the request contract."""
    rows = with_json_description(requests, "body", "_d")
    d = F.col("_d")
    is_obj = d["kind"] == "object"
    u_present, u_type, u_value = _field(d, "user_id")
    s_present, s_type, s_value = _field(d, "session_id")
    f_present, f_type, f_value = _field(d, "feature")
    m_present, m_type, m_value = _field(d, "message")
    checks = [
        ("user_id_invalid", ~u_present | (u_type != "string")),
        ("session_id_invalid", ~s_present | (s_type != "string")),
        ("feature_invalid", f_present & (f_type != "string")),
        ("message_invalid", ~m_present | (m_type != "string") | (m_value == "")),
    ]
    found = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    violations = F.when(is_obj, found).otherwise(F.array(F.lit("malformed")))
    text = lambda t, v: F.when(is_obj & (t == "string"), v)
    feature = F.when(is_obj & ~f_present, F.lit(DEFAULT_FEATURE)).otherwise(text(f_type, f_value))
    cid, from_header = request_correlation_id(F.col("request_id_header"), F.col("request_id"))
    return rows.select(
        "request_id", "received_at",
        text(u_type, u_value).alias("user_id"), text(s_type, s_value).alias("session_id"),
        feature.alias("feature"), text(m_type, m_value).alias("message"),
        (F.size(violations) == 0).alias("valid"), violations.alias("violations"),
        cid.alias("correlation_id"), from_header.alias("id_from_header"))


def valid_requests(requests: DataFrame) -> DataFrame:
    return parse_requests(requests).where("valid")


def retrieve_by_keyword(requests: DataFrame, corpus: DataFrame, message: str = "message",
                        fallback: str = sc.FALLBACK_DOCUMENT) -> DataFrame:
    """Add ``keyword`` and ``docs``: the first corpus keyword found in the message.

    The corpus is a list that people maintain and does not grow with the traffic.
    It becomes one row, in order of priority, that every message is held against.
    """
    entries = F.array_sort(F.collect_list(F.struct("priority", "keyword", "docs")))
    low = requests.withColumn("_low", F.lower(F.col(message)))
    found = F.get(F.filter("_corpus", lambda e: F.col("_low").contains(e.keyword)), F.lit(0))
    return (low.crossJoin(F.broadcast(corpus.agg(entries.alias("_corpus"))))
            .withColumn("_found", found)
            .select(*requests.columns, F.col("_found.keyword").alias("keyword"),
                    F.coalesce("_found.docs", F.array(F.lit(fallback))).alias("docs")))


def python_list_text(docs: Column) -> Column:
    """A list of strings written as Python prints it, e.g. ['a', "it's"]."""
    quoted = F.transform(docs, lambda d: F.when(d.contains("'") & ~d.contains('"'),
                                                F.concat(F.lit('"'), d, F.lit('"')))
                         .otherwise(F.concat(F.lit("'"), d, F.lit("'"))))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def prompt_text(feature: Column, docs: Column, message: Column) -> Column:
    return F.concat(F.lit("Feature="), feature, F.lit("\nDocs="), python_list_text(docs),
                    F.lit("\nQuestion="), message)


def estimate_input_tokens(requests: DataFrame, corpus: DataFrame) -> DataFrame:
    """Prompt length in characters and the estimated input tokens per valid request."""
    rows = retrieve_by_keyword(valid_requests(requests), corpus)
    chars = F.length(prompt_text(F.col("feature"), F.col("docs"), F.col("message"))).cast("long")
    return rows.select("request_id", chars.alias("prompt_chars"), sc.estimated_tokens(chars).alias("tokens_in"))


def distinct_generations(generations: DataFrame) -> DataFrame:
    """One generations row per request (rows sharing a request_id are copies)."""
    return generations.dropDuplicates(["request_id"])


def normalize_error_types(generations: DataFrame) -> DataFrame:
    """Failed model runs with the error type the service reports."""
    failed = distinct_generations(generations).where(F.col("error_class").isNotNull())
    return failed.select("request_id", "error_class", "error_message",
                         sc.normalize_error_type(F.col("error_class"), F.col("error_message")).alias("error_type"))


def stage_columns() -> list[Column]:
    """Per-stage milliseconds, total and stages done from ``clock_marks``."""
    marks = F.col("clock_marks")
    n = F.size(marks)

    def span(i: int) -> Column:
        # Stage i runs from mark i to mark i+1 (1-based).
        return F.when(n >= i + 1, ((F.element_at(marks, i + 1) - F.element_at(marks, i)) * F.lit(1000.0))
                      .cast("long"))

    total = F.when(n >= 6, ((F.element_at(marks, 6) - F.element_at(marks, 1)) * F.lit(1000.0)).cast("long"))
    return [*[span(i + 1).alias(f"{s}_ms") for i, s in enumerate(sc.STAGES)],
            total.alias("total_ms"), (n - 1).cast("int").alias("stages_done")]


def stage_durations(generations: DataFrame) -> DataFrame:
    """Whole milliseconds per stage from each run's successive clock marks."""
    return distinct_generations(generations).select("request_id", *stage_columns())


def score_quality(requests: DataFrame, generations: DataFrame, corpus: DataFrame) -> DataFrame:
    """Heuristic quality (0..1) of each answered valid request."""
    rows = retrieve_by_keyword(valid_requests(requests), corpus)
    answers = distinct_generations(generations).where(F.col("answer").isNotNull()).select("request_id", "answer")
    joined = rows.join(answers, "request_id")
    tenths = sc.quality_tenths(F.col("message"), F.col("answer"), F.size("docs"))
    return joined.select("request_id", (tenths / F.lit(10.0)).alias("quality_score"))


def check_expected_answers(requests: DataFrame, generations: DataFrame, expected: DataFrame) -> DataFrame:
    """Answers to known questions checked against their required phrases."""
    rows = valid_requests(requests).select("request_id", "message")
    answers = distinct_generations(generations).where(F.col("answer").isNotNull()).select("request_id", "answer")
    pairs = rows.join(answers, "request_id").join(expected, F.col("message") == F.col("question"))
    low = F.lower(F.col("answer"))
    missing = F.filter("must_include", lambda p: ~low.contains(F.lower(p)))
    size = F.size("must_include")
    return pairs.select(
        "request_id", "question", "must_include", missing.alias("missing"),
        F.when(size > 0, (size - F.size(missing)) / size).alias("coverage"),
        (F.size(missing) == 0).alias("passed"))


def serve_chat_requests(requests: DataFrame, generations: DataFrame, corpus: DataFrame) -> DataFrame:
    """``serve_valid_requests`` for raw request bodies."""
    return serve_valid_requests(valid_requests(requests), generations, corpus)


def serve_valid_requests(valid: DataFrame, generations: DataFrame, corpus: DataFrame) -> DataFrame:
    """Per valid request with a model output: retrieval, tokens, cost, quality,
    stage timings, anomaly flags and outcome (internal columns kept).

    Extra columns: received_at, message, answer, their previews,
    error_message, docs, retrieval_ms and stage times, used to build log
    events and spans.
    """
    rows = retrieve_by_keyword(valid, corpus)
    # One de-duplicated pass over the model outputs gives both the outputs
    # and their stage times.
    gens = distinct_generations(generations).select(
        "request_id", F.col("model").alias("gen_model"), "answer", "tokens_out", "error_class",
        "error_message", *stage_columns())
    joined = rows.join(gens, "request_id")
    failed = F.col("error_class").isNotNull()
    ok = ~failed
    chars = F.length(prompt_text(F.col("feature"), F.col("docs"), F.col("message"))).cast("long")
    tokens_in = sc.estimated_tokens(chars)
    tokens_out = F.col("tokens_out")
    cost = F.when(tokens_out.isNotNull(), sc.price(tokens_in, tokens_out))
    quality = F.when(F.col("answer").isNotNull(), sc.quality_tenths(
        F.col("message"), F.col("answer"), F.size("docs")) / F.lit(10.0))
    return joined.select(
        "request_id", "correlation_id", pii.pseudonym(F.col("user_id")).alias("user_id_hash"), "session_id",
        "feature", F.col("gen_model").alias("model"),
        F.when(failed, "failed").otherwise("ok").alias("status"),
        F.when(failed, sc.normalize_error_type(F.col("error_class"), F.col("error_message"))).alias("error_type"),
        F.when(ok, F.col("total_ms")).alias("latency_ms"),
        F.when(ok, tokens_in).alias("tokens_in"), F.when(ok, tokens_out).alias("tokens_out"),
        F.when(ok, cost).alias("cost_usd"), F.when(ok, quality).alias("quality_score"),
        F.when(ok, F.coalesce(F.col("retrieval_ms") > sc.SLOW_RETRIEVAL_MS, F.lit(False))).alias("slow_retrieval"),
        F.when(ok, F.coalesce(tokens_out > sc.COST_SPIKE_TOKENS, F.lit(False))).alias("cost_spike"),
        "received_at", "message", "answer", pii.safe_preview(F.col("message")).alias("message_preview"),
        pii.safe_preview(F.col("answer")).alias("answer_preview"), "error_message", "docs", "parse_ms", "retrieval_ms", "llm_call_ms",
        "quality_check_ms", "post_process_ms", "total_ms")


SERVED_COLUMNS = ["request_id", "correlation_id", "user_id_hash", "session_id", "feature", "model", "status",
                  "error_type", "latency_ms", "tokens_in", "tokens_out", "cost_usd", "quality_score",
                  "slow_retrieval", "cost_spike"]

EVENT_COLUMNS = ["request_id", "position", "ts", "event", "level", "service", "correlation_id", "env",
                 "user_id_hash", "session_id", "feature", "model", "latency_ms", "tokens_in", "tokens_out",
                 "cost_usd", "quality_score", "error_type", "duration_ms", "message_preview",
                 "answer_preview", "detail"]


def request_log_events(served: DataFrame, env: str = "dev") -> DataFrame:
    """Ordered log events of each served request, numbered from 1.

    Times are the arrival time plus the elapsed stage time at which each
    event is written, never decreasing along the sequence.
    """
    def at(ms: Column) -> Column:
        return F.col("received_at") + F.make_dt_interval(secs=ms.cast("double") / F.lit(1000.0))

    z = F.lit(0).cast("long")
    after_retrieval = F.greatest(z, F.coalesce(F.col("parse_ms"), z) + F.coalesce(F.col("retrieval_ms"), z))
    after_llm = F.greatest(after_retrieval, after_retrieval + F.coalesce(F.col("llm_call_ms"), z))
    done = F.greatest(after_llm, F.coalesce(F.col("total_ms"), after_llm))
    null_s, null_l, null_d = (F.lit(None).cast("string"), F.lit(None).cast("long"), F.lit(None).cast("double"))

    def event(name, level, service, ts, latency=null_l, tin=null_l, tout=null_l, cost=null_d, quality=null_d,
              error=null_s, duration=null_l, msg=null_s, ans=null_s, detail=null_s):
        return F.struct(F.lit(name).alias("event"), F.lit(level).alias("level"),
                        (F.lit(service) if service else null_s).alias("service"), ts.alias("ts"),
                        latency.alias("latency_ms"), tin.alias("tokens_in"), tout.alias("tokens_out"),
                        cost.alias("cost_usd"), quality.alias("quality_score"), error.alias("error_type"),
                        duration.alias("duration_ms"), msg.alias("message_preview"),
                        ans.alias("answer_preview"), detail.alias("detail"))

    cost = F.col("cost_usd").cast("double")
    msg_preview = F.col("message_preview")
    events = F.array(
        event("request_received", "info", "api", F.col("received_at"), msg=msg_preview),
        F.when(F.coalesce(F.col("slow_retrieval"), F.lit(False)),
               event("rag_slow", "error", None, at(after_retrieval), error=F.lit("rag_slow"),
                     duration=F.col("retrieval_ms"))),
        F.when(F.coalesce(F.col("cost_spike"), F.lit(False)),
               event("cost_spike", "error", None, at(after_llm), error=F.lit("cost_spike"),
                     tout=F.col("tokens_out"), cost=cost)),
        F.when(F.col("status") == "ok",
               event("response_sent", "info", "api", at(done), latency=F.col("latency_ms"),
                     tin=F.col("tokens_in"), tout=F.col("tokens_out"), cost=cost,
                     quality=F.col("quality_score"), ans=F.col("answer_preview")))
        .otherwise(event("request_failed", "error", "api", at(done), error=F.col("error_type"),
                         detail=F.col("error_message"), msg=msg_preview)))
    kept = F.filter(events, lambda e: e.isNotNull())
    exploded = served.select("*", F.posexplode(kept).alias("_pos", "_e"))
    return exploded.select(
        "request_id", (F.col("_pos") + 1).cast("int").alias("position"), F.col("_e.ts").alias("ts"),
        F.col("_e.event").alias("event"), F.col("_e.level").alias("level"), F.col("_e.service").alias("service"),
        "correlation_id", F.lit(env).alias("env"), "user_id_hash", "session_id", "feature", "model",
        *[F.col(f"_e.{c}").alias(c) for c in ["latency_ms", "tokens_in", "tokens_out", "cost_usd",
                                              "quality_score", "error_type", "duration_ms",
                                              "message_preview", "answer_preview", "detail"]])


def events_as_log_rows(events: DataFrame) -> DataFrame:
    """Request events in the event-log layout, followed by request_id and position."""
    return events.select(
        "ts", "level", "service", "event", "correlation_id", "env", "user_id_hash", "session_id", "feature",
        "model", "latency_ms", "tokens_in", "tokens_out", "cost_usd", "quality_score", "error_type",
        F.lit(None).cast("string").alias("tool_name"), "duration_ms",
        F.lit(None).cast("struct<parse:bigint,retrieval:bigint,llm_call:bigint,quality_check:bigint,"
                         "post_process:bigint,total:bigint>").alias("spans"),
        F.struct(F.col("message_preview"), F.col("answer_preview"), F.col("detail"),
                 F.lit(None).cast("string").alias("name"),
                 F.lit(None).cast("boolean").alias("tracing_enabled")).alias("payload"),
        "request_id", "position")


SPAN_COLUMNS = ["request_id", "trace_id", "span_id", "parent_span_id", "span_name", "depth", "correlation_id",
                "user_id_hash", "session_id", "tags", "doc_count", "query_preview", "usage_input",
                "usage_output", "level", "status_message", "duration_ms"]


def trace_table(served: DataFrame) -> DataFrame:
    """Three nested spans per served request: http_chat > generation > rag_retrieval."""
    trace_id = F.concat(F.lit("trace-"), F.col("request_id").cast("string"))
    ok = F.col("status") == "ok"
    status = (F.when(F.coalesce(F.col("cost_spike"), F.lit(False)), F.lit("cost_spike"))
              .when(F.coalesce(F.col("slow_retrieval"), F.lit(False)), F.lit("rag_slow"))
              .when(F.col("status") == "failed", F.col("error_type")))
    names = ["http_chat", "generation", "rag_retrieval"]
    # Only names go through the generator, so a reader of few columns computes only those.
    rows = served.select("*", F.posexplode(F.array(*[F.lit(n) for n in names])).alias("_depth", "span_name"))
    parent = F.get(F.array(*[F.lit(n) for n in names]), F.col("_depth") - 1)

    def on(name: str, value: Column) -> Column:
        return F.when(F.col("span_name") == name, value)

    level = F.when(status.isNotNull(), F.lit("ERROR")).otherwise(F.lit("DEFAULT"))
    return rows.select(
        "request_id", trace_id.alias("trace_id"), F.concat(trace_id, F.lit("/"), "span_name").alias("span_id"),
        F.concat(trace_id, F.lit("/"), parent).alias("parent_span_id"), "span_name", F.col("_depth").alias("depth"),
        "correlation_id", "user_id_hash", "session_id",
        F.array(F.lit("lab"), F.col("feature"), F.col("model")).alias("tags"),
        on("generation", F.when(ok, F.size("docs"))).alias("doc_count"),
        on("generation", F.when(ok, F.col("message_preview"))).alias("query_preview"),
        on("generation", F.when(ok, F.col("tokens_in"))).alias("usage_input"),
        on("generation", F.when(ok, F.col("tokens_out"))).alias("usage_output"),
        on("generation", level).alias("level"), on("generation", status).alias("status_message"),
        on("rag_retrieval", F.col("retrieval_ms")).alias("duration_ms")).select(*SPAN_COLUMNS)


def span_tree_paths(spans: DataFrame) -> DataFrame:
    """Root, depth and name path of each span by following parent links.

    Each round joins every unresolved span with its current ancestor, so
    the number of rounds is the greatest depth. The links are stored once and
    a round stores only what it resolved or goes on with. A chain that reaches a
    missing parent, or is still open after as many hops as its trace has
    spans (a loop), gets nulls.
    """
    nodes = store(spans.select("request_id", "span_id", "parent_span_id", "span_name"), "spans")
    parents = nodes.select("request_id", F.col("span_id").alias("_cur"), F.lit(True).alias("_found"),
                           F.col("parent_span_id").alias("_next"), F.col("span_name").alias("_name"))
    def resolved(rows: DataFrame, good: Column, depth: int) -> DataFrame:
        return rows.select("request_id", "span_name", F.when(good, F.lit(depth)).alias("depth"),
                           F.when(good, F.array_join("_path", "/")).alias("path"),
                           F.when(good, F.get("_path", F.lit(0))).alias("root_name"))

    size = F.count(F.lit(1)).over(Window.partitionBy("request_id"))
    started = nodes.where("request_id is not null").withColumn("_path", F.array("span_name"))
    finished = [resolved(started.where("parent_span_id is null"), F.lit(True), 0)]
    pending = started.withColumn("_size", size).where("parent_span_id is not null").select(
        "request_id", "span_name", "_size", F.col("parent_span_id").alias("_cur"), "_path")
    depth = 0
    while True:
        depth += 1
        # Many ids may take few bytes on disk, hence the hint against a broadcast.
        step = store(pending.join(parents.hint("merge"), ["request_id", "_cur"], "left").select(
            "request_id", "span_name", "_size", F.col("_next").alias("_cur"),
            F.concat(F.array("_name"), "_path").alias("_path"),
            (F.col("_found") & F.col("_next").isNull()).alias("_done"),
            (F.col("_next").isNotNull() & (F.lit(depth) < F.col("_size"))).alias("_open")), "span-paths")
        finished.append(resolved(step.where("not _open"), F.col("_done"), depth))
        pending = step.where("_open").select("request_id", "span_name", "_size", "_cur", "_path")
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, finished)


def retrieval_hit_rate(requests: DataFrame, corpus: DataFrame) -> DataFrame:
    """Share of valid requests per feature and UTC day whose retrieval found a keyword.

    A miss means the request got only the fallback document.
    """
    from chatlens.functions import timecols as tc
    rows = retrieve_by_keyword(valid_requests(requests), corpus)
    return rows.groupBy(tc.local_date("received_at").alias("day"), "feature").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.col("keyword")).alias("matched")).withColumn(
        "hit_pct", F.col("matched") / F.col("requests") * F.lit(100.0))


def answered_requests(served: DataFrame) -> DataFrame:
    """Successful served requests with a cost."""
    return served.where((F.col("status") == "ok") & F.col("cost_usd").isNotNull())


def compare_models(served: DataFrame) -> DataFrame:
    """Mean quality, latency and cost of each pair of models on the questions both answered.

    A question is a feature and a message, compared exactly, and weighs the same however
    often it was asked. Pairs are made per question from one entry for each model, so
    their number follows the number of models and not the traffic.
    """
    measures = {"quality": "quality_score", "latency_ms": "latency_ms", "cost_usd": "cost_usd"}
    rows = answered_requests(served).where(F.col("quality_score").isNotNull() & F.col("latency_ms").isNotNull())
    per_model = rows.groupBy("feature", F.sha2("message", 256).alias("question"), "model").agg(
        *[F.avg(F.col(c).cast("double")).alias(m) for m, c in measures.items()])
    answers = per_model.groupBy("feature", "question").agg(
        F.array_sort(F.collect_list(F.struct("model", *measures))).alias("answers"))
    pairs = (answers.where(F.size("answers") > 1)
             .select("answers", F.posexplode("answers").alias("at", "a"))
             .select("a", F.explode(F.slice("answers", F.col("at") + 2, F.size("answers"))).alias("b")))
    return pairs.groupBy(F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b")).agg(
        F.count("*").alias("questions"),
        *[F.avg(F.col(side)[m]).alias(f"{m}_{side}") for m in measures for side in ("a", "b")])


def corpus_gap_words(requests: DataFrame, corpus: DataFrame) -> DataFrame:
    """Words of messages for which retrieval found no document: candidates for new keywords.

    Personal data is redacted first. A word counts once per request. Every word of an
    unmatched message is listed, with its share of unmatched requests.
    """
    rows = retrieve_by_keyword(valid_requests(requests), corpus)
    text = F.lower(F.regexp_replace(pii.redact(F.col("message")), r"\[REDACTED_[A-Z_]+\]", " "))
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)))
    missed = F.col("keyword").isNull()
    return (rows.select("user_id", missed.alias("missed"), F.explode(words).alias("word"))
            .groupBy("word").agg(F.count_if("missed").alias("misses"), F.count("*").alias("requests"),
                                 F.count_distinct(F.when(F.col("missed"), F.col("user_id"))).alias("users"))
            .where("misses > 0")
            .select("word", "misses", "requests", (F.col("misses") / F.col("requests") * 100).alias("miss_pct"), "users"))


def prompt_cache_savings(served: DataFrame) -> DataFrame:
    """What a cache for repeated prompts would have saved, per feature.

    Of the requests with the same model and prompt, the first is paid for and the others
    are hits. Only the digest of a prompt is shuffled, and its requests are summed up
    before, so a prompt that many send is no large group.
    """
    prompt = F.sha2(prompt_text(F.col("feature"), F.col("docs"), F.col("message")), 256)
    groups = answered_requests(served).groupBy("model", prompt.alias("prompt"), "feature").agg(
        F.count("*").alias("n"), F.sum("cost_usd").alias("cost"),
        F.min(F.struct("received_at", "request_id", "cost_usd")).alias("first"))
    # The feature is part of the prompt; a message that imitates another feature's prompt may still repeat it.
    paid = F.row_number().over(Window.partitionBy("model", "prompt").orderBy("first")) == 1
    hits = F.col("n") - F.col("paid").cast("long")
    saved = F.col("cost") - F.when(F.col("paid"), F.col("first.cost_usd")).otherwise(0)
    return groups.withColumn("paid", paid).groupBy("feature").agg(
        F.sum("n").alias("requests"), F.sum(hits).alias("hits"), (F.sum(hits) / F.sum("n") * 100).alias("hit_pct"),
        F.sum("cost").cast("double").alias("cost_usd"), F.sum(saved).cast("double").alias("saved_usd"))
