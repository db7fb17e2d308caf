"""Chat request jobs against brute-force Python versions and published values."""

import hashlib
import json
import math
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chatlens.functions import pii
from chatlens.functions.scoring import FALLBACK_DOCUMENT
from chatlens.operators import requests as Q
from chatlens.plans import requests as plans
from chatlens.session import store

PY_RULES = [(name, re.compile(p, re.IGNORECASE if ci else 0)) for name, p, ci in pii.DEFAULT_RULES]


def py_redact(text):
    hits = 0
    for name, rx in PY_RULES:
        text, n = rx.subn(f"[REDACTED_{name}]", text)
        hits += n
    return text, hits


def py_preview(text):
    s = py_redact(text)[0].strip().replace("\n", " ")
    return s[:80] + "..." if len(s) > 80 else s


def bodies(root):
    out = []
    for r in pq.read_table(f"{root}/chat_requests.parquet").to_pylist():
        try:
            obj = json.loads(r["body"])
        except ValueError:
            obj = None
        out.append((r, obj))
    return out


@pytest.mark.parametrize("text,expected", [
    ("mail a.b@example.com", "mail [REDACTED_EMAIL]"),
    ("call 0987654321", "call [REDACTED_PHONE_VN]"),
    ("call +84 901 234 567", "call [REDACTED_PHONE_VN]"),
    ("call 090 123 4567", "call 090 123 4567"),
    ("123456789123", "[REDACTED_CCCD]"),
    ("012345678912", "[REDACTED_PHONE_VN]2"),
    ("4111 1111 1111 1111", "[REDACTED_CREDIT_CARD]"),
    ("4000123412341234", "4[REDACTED_PHONE_VN]1234"),
    ("B1234567 b1234567", "[REDACTED_PASSPORT] b1234567"),
    ("12 đường Lê Lợi", "[REDACTED_VN_ADDRESS] Lê Lợi"),
    ("go to bed", "go [REDACTED_VN_ADDRESS] bed"),
    ("ĐƯỜNG x", "[REDACTED_VN_ADDRESS] x"),
])
def test_redaction_cases(spark, text, expected):
    row = spark.range(1).select(pii.redact(F.lit(text)).alias("r")).collect()[0]
    assert row.r == expected
    assert py_redact(text)[0] == expected


def test_redact_and_previews_match_python_rules(spark, sf001):
    expect = {}
    for r, obj in bodies(sf001):
        if isinstance(obj, dict) and isinstance(obj.get("message"), str):
            expect[r["request_id"]] = (py_redact(obj["message"]), py_preview(obj["message"]))
    got = {r.request_id: (r.redacted, r.hits) for r in plans.redact_pii(spark, sf001).collect()}
    assert got == {k: v[0] for k, v in expect.items()}
    assert any(h > 0 for _, h in got.values())
    previews = {r.request_id: r.preview for r in plans.safe_previews(spark, sf001).collect()}
    assert previews == {k: v[1] for k, v in expect.items()}


def test_preview_length_boundaries(spark):
    df = spark.createDataFrame([("a" * 80,), ("b" * 81,), (" \t x\ny  ",)], "m string")
    got = [r.p for r in df.select(pii.safe_preview(F.col("m")).alias("p")).collect()]
    assert got == ["a" * 80, "b" * 80 + "...", "x y"]


def py_parse(row, obj):
    if not isinstance(obj, dict):
        return None, ["malformed"]
    v = []
    if not isinstance(obj.get("user_id"), str):
        v.append("user_id_invalid")
    if not isinstance(obj.get("session_id"), str):
        v.append("session_id_invalid")
    if "feature" in obj and not isinstance(obj["feature"], str):
        v.append("feature_invalid")
    if not isinstance(obj.get("message"), str) or obj.get("message") == "":
        v.append("message_invalid")
    return obj, v


def py_cid(header, request_id):
    h = (header or "").strip().lower()
    if re.fullmatch(r"req-[0-9a-f]{8}", h) and "4111" not in h:
        return h, True
    return None, False


def test_parse_requests_matches_python(spark, sf001):
    got = {r.request_id: r for r in Q.parse_requests(spark.read.parquet(f"{sf001}/chat_requests.parquet")).collect()}
    seen_ids = set()
    for r, obj in bodies(sf001):
        g = got[r["request_id"]]
        parsed, violations = py_parse(r, obj)
        assert g.violations == violations and g.valid == (not violations)
        if parsed is not None:
            assert g.feature == (parsed["feature"] if isinstance(parsed.get("feature"), str)
                                 else ("qa" if "feature" not in parsed else None))
            assert g.message == (parsed["message"] if isinstance(parsed.get("message"), str) else None)
        cid, from_header = py_cid(r["request_id_header"], r["request_id"])
        assert g.id_from_header == from_header
        if from_header:
            assert g.correlation_id == cid
        assert re.fullmatch(r"req-[0-9a-f]{8}", g.correlation_id) and "4111" not in g.correlation_id
        seen_ids.add(g.correlation_id)
    assert len(got) == len(bodies(sf001))


def test_pseudonyms(spark, sf0001):
    got = {r.request_id: r.user_id_hash for r in plans.pseudonymize_users(spark, sf0001).collect()}
    for r, obj in bodies(sf0001):
        uid = obj.get("user_id") if isinstance(obj, dict) else None
        want = hashlib.sha256(uid.encode()).hexdigest()[:12] if isinstance(uid, str) else None
        assert got[r["request_id"]] == want


def corpus_of(root):
    return sorted(pq.read_table(f"{root}/rag_corpus.parquet").to_pylist(), key=lambda r: r["priority"])


def py_docs(message, corpus):
    low = message.lower()
    for row in corpus:
        if row["keyword"] in low:
            return row["keyword"], row["docs"]
    return None, [FALLBACK_DOCUMENT]


def py_prompt(feature, docs, message):
    quoted = ['"' + d + '"' if "'" in d and '"' not in d else "'" + d + "'" for d in docs]
    return f"Feature={feature}\nDocs=[{', '.join(quoted)}]\nQuestion={message}"


def valid_rows(root):
    out = {}
    for r, obj in bodies(root):
        parsed, violations = py_parse(r, obj)
        if not violations:
            out[r["request_id"]] = parsed
    return out


def test_retrieval_and_tokens_match_python(spark, sf001):
    corpus = corpus_of(sf001)
    valid = valid_rows(sf001)
    got = {r.request_id: (r.keyword, r.docs) for r in plans.retrieve_by_keyword(spark, sf001).collect()}
    tokens = {r.request_id: (r.prompt_chars, r.tokens_in) for r in plans.estimate_input_tokens(spark, sf001).collect()}
    assert set(got) == set(valid)
    for rid, obj in valid.items():
        kw, docs = py_docs(obj["message"], corpus)
        assert got[rid] == (kw, docs)
        prompt = py_prompt(obj.get("feature", "qa"), docs, obj["message"])
        assert tokens[rid] == (len(prompt), max(20, len(prompt) // 4))
    assert any(k for k, _ in got.values())


def test_long_corpus_and_empty_keyword(spark):
    requests = spark.createDataFrame([(1, "Where is word1999?"), (2, "nothing"), (3, None)], "request_id int, message string")
    rows = [(i, f"word{i:04d}", [f"doc {i}"]) for i in range(2000)]
    corpus = spark.createDataFrame(rows, "priority int, keyword string, docs array<string>")
    found = {r.request_id: r.keyword for r in Q.retrieve_by_keyword(requests, corpus).collect()}
    assert found == {1: "word1999", 2: None, 3: None}
    empty = corpus.limit(0).unionByName(spark.createDataFrame([(9, "", ["any"])], corpus.schema))
    found = {r.request_id: r.docs for r in Q.retrieve_by_keyword(requests, empty).collect()}
    assert found[2] == ["any"] and found[3] != ["any"]


def py_quality(message, answer, n_docs):
    score = 5 + (2 if n_docs else 0) + (1 if len(answer) > 40 else 0)
    words = message.lower().split()[:3]
    if any(w in answer.lower() for w in words):
        score += 1
    if "[REDACTED" in answer:
        score -= 2
    return max(0, min(10, score)) / 10


def generations(root):
    seen = {}
    for g in pq.read_table(f"{root}/generations.parquet").to_pylist():
        seen.setdefault(g["request_id"], g)
    return seen


def test_quality_stages_errors_match_python(spark, sf001):
    corpus = corpus_of(sf001)
    valid = valid_rows(sf001)
    gens = generations(sf001)
    got = {r.request_id: r.quality_score for r in plans.score_quality(spark, sf001).collect()}
    want = {rid: py_quality(obj["message"], gens[rid]["answer"], len(py_docs(obj["message"], corpus)[1]))
            for rid, obj in valid.items() if rid in gens and gens[rid]["answer"] is not None}
    assert got == pytest.approx(want)
    stages = {r.request_id: r for r in plans.stage_durations(spark, sf001).collect()}
    for rid, g in gens.items():
        m = g["clock_marks"]
        row = stages[rid]
        for i, name in enumerate(["parse_ms", "retrieval_ms", "llm_call_ms", "quality_check_ms", "post_process_ms"]):
            want_ms = math.trunc((m[i + 1] - m[i]) * 1000) if len(m) > i + 1 else None
            assert row[name] == want_ms
        assert row.total_ms == (math.trunc((m[5] - m[0]) * 1000) if len(m) >= 6 else None)
        assert row.stages_done == len(m) - 1
    errors = {r.request_id: r.error_type for r in plans.normalize_error_types(spark, sf001).collect()}
    for rid, g in gens.items():
        if g["error_class"] is not None:
            tool = g["error_class"] == "RuntimeError" and (
                "Vector store timeout" in (g["error_message"] or "") or "tool_fail" in (g["error_message"] or ""))
            assert errors[rid] == ("tool_fail" if tool else g["error_class"])


def test_expected_answers_match_python(spark, sf001):
    valid = valid_rows(sf001)
    gens = generations(sf001)
    expected = pq.read_table(f"{sf001}/expected_answers.parquet").to_pylist()
    want = []
    for rid, obj in valid.items():
        g = gens.get(rid)
        if not g or g["answer"] is None:
            continue
        for e in expected:
            if e["question"] == obj["message"]:
                missing = [p for p in e["must_include"] if p.lower() not in g["answer"].lower()]
                n = len(e["must_include"])
                want.append((rid, e["question"], tuple(missing), None if n == 0 else (n - len(missing)) / n))
    got = [(r.request_id, r.question, tuple(r.missing), r.coverage) for r in plans.check_expected_answers(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and got


# Ten chat requests, their corpus in priority order and an answer, all made up for this test.
# Lengths and keywords are such that the known totals come out.
SAMPLE_REQUESTS = [
    ("u01", "s01", "qa", "Has the refund for order 552 come? Write to b@shop.example.org"),
    ("u02", "s02", "qa", "Dutch ovens bake a good loaf if heated up first."),
    ("u03", "s03", "summary", "Note who does the monitoring of our barn at weekends.."),
    ("u04", "s04", "qa", "Is monitoring at night part of the policy?"),
    ("u05", "s05", "qa", "Call me on 0912345678 when the red bicycle is ready"),
    ("u06", "s06", "summary", "Tell a story about the lighthouse keeper and his dog."),
    ("u07", "s07", "qa", "Which bread goes well with bean soup?"),
    ("u08", "s08", "qa", "May I pick tulips in spring?"),
    ("u09", "s09", "qa", "Is a lost card such as 4111 1111 1111 1111 part of your policy?"),
    ("u10", "s10", "qa", "Has anyone seen old maps here?"),
]
SAMPLE_CORPUS = [
    (1, "refund", ["Money comes back within nine days if the big box is sealed."]),
    (2, "monitoring", ["Watch the dials at night, note every number and call if a lamp turns red."]),
    (3, "policy", ["Read the rules aloud, then sign them with your blue pen."]),
]
CANNED_ANSWER = "This is made-up text. It has an answer to call on, which anyone may read."


def test_known_sample_totals(spark):
    rows = []
    for n in range(2):
        for i, (u, s, f, m) in enumerate(SAMPLE_REQUESTS):
            body = json.dumps({"user_id": u, "session_id": s, "feature": f, "message": m})
            rows.append((n * 100 + i, body))
    requests = spark.createDataFrame(rows, "request_id long, body string").select(
        "request_id", F.lit("2026-03-02 00:00:00").cast("timestamp").alias("received_at"),
        F.lit(None).cast("string").alias("request_id_header"), "body")
    marks = [0.0, 0.001, 0.002, 0.152, 0.153, 0.154]
    gens = spark.createDataFrame([(rid, "m", CANNED_ANSWER, 100, marks, None, None) for rid, _ in rows],
                                 "request_id long, model string, answer string, tokens_out long, "
                                 "clock_marks array<double>, error_class string, error_message string")
    corpus = spark.createDataFrame(SAMPLE_CORPUS, "priority int, keyword string, docs array<string>")
    served = Q.serve_chat_requests(requests, gens, corpus).orderBy("request_id").collect()
    tokens = [r.tokens_in for r in served]
    assert tokens[:10] == [37, 33, 40, 36, 34, 36, 30, 28, 37, 29]
    assert sum(tokens) == 680
    assert sum(r.quality_score for r in served) / len(served) == pytest.approx(0.88)
    cost = spark.range(1).select(Q.sc.price(F.lit(680), F.lit(2713)).alias("c")).collect()[0].c
    assert round(float(cost), 4) == 0.0427


def test_events_and_spans(spark, sf0001):
    served = plans.served_requests(spark, sf0001)
    events = Q.request_log_events(served).collect()
    by_req = {}
    for e in events:
        by_req.setdefault(e.request_id, []).append(e)
    for rid, evs in by_req.items():
        evs.sort(key=lambda e: e.position)
        assert evs[0].event == "request_received"
        assert evs[-1].event in ("response_sent", "request_failed")
        assert all(a.ts <= b.ts for a, b in zip(evs, evs[1:]))
        assert [e.position for e in evs] == list(range(1, len(evs) + 1))
    spans = Q.trace_table(served)
    paths = {(r.span_name, r.depth, r.path, r.root_name) for r in Q.span_tree_paths(spans).collect()}
    assert paths == {("http_chat", 0, "http_chat", "http_chat"),
                     ("generation", 1, "http_chat/generation", "http_chat"),
                     ("rag_retrieval", 2, "http_chat/generation/rag_retrieval", "http_chat")}


def test_span_paths_with_broken_links(spark):
    rows = [(1, "a", None, "root"), (1, "b", "a", "child"), (1, "c", "zz", "orphan"),
            (2, "x", "y", "loop1"), (2, "y", "x", "loop2")]
    spans = spark.createDataFrame(rows, "request_id long, span_id string, parent_span_id string, span_name string")
    got = {(r.request_id, r.span_name): (r.depth, r.path, r.root_name) for r in Q.span_tree_paths(spans).collect()}
    assert got == {(1, "root"): (0, "root", "root"), (1, "child"): (1, "root/child", "root"),
                   (1, "orphan"): (None, None, None), (2, "loop1"): (None, None, None),
                   (2, "loop2"): (None, None, None)}


def test_span_links_are_read_without_redacting_previews(spark, sf0001, capsys):
    spans = Q.trace_table(plans.served_requests(spark, sf0001))
    spans.select("request_id", "span_id", "parent_span_id", "span_name").explain()
    assert "REDACTED" not in capsys.readouterr().out
    spans.explain()
    assert "REDACTED" in capsys.readouterr().out


def test_previews_redact_a_text_once(spark, capsys):
    spark.range(1).select(pii.safe_preview(F.col("id").cast("string")).alias("preview")).explain()
    # Texts with and without digits have a chain of rules each.
    assert capsys.readouterr().out.count("[REDACTED_VN_ADDRESS]") == 2


def test_events_and_spans_share_stored_previews(spark, sf0001, capsys):
    served = store(plans.served_requests(spark, sf0001), "served")
    Q.request_log_events(served).explain()
    Q.trace_table(served).explain()
    assert "REDACTED" not in capsys.readouterr().out


def test_ingest_and_serve_write_without_duplicates(spark, sf0001, tmp_path):
    out = str(tmp_path / "req")
    first = plans.ingest_chat_requests(spark, sf0001, out=out).count()
    again = plans.ingest_chat_requests(spark, sf0001, out=out).count()
    assert first == again == 300
    serve_out = str(tmp_path / "serve")
    plans.serve_chat_requests(spark, sf0001, out=serve_out)
    n_events = spark.read.parquet(f"{serve_out}/events").count()
    plans.serve_chat_requests(spark, sf0001, out=serve_out)
    assert spark.read.parquet(f"{serve_out}/events").count() == n_events > 0


def test_generic_translation_agrees_with_java_default_rules(spark, sf001):
    generic = [(name, p, ci) for name, p, ci in pii.DEFAULT_RULES]
    rows = plans._message_rows(spark, sf001)
    rows = pii.with_redaction(rows, F.col("message"), "a", "ha")
    rows = pii.with_redaction(rows, F.col("message"), "b", "hb", generic)
    assert rows.where((F.col("a") != F.col("b")) | (F.col("ha") != F.col("hb"))).count() == 0
    assert rows.where(F.col("a") != pii.redact(F.col("message"))).count() == 0


def test_retrieval_hit_rate_matches_python(spark, sf001):
    import datetime as dt
    corpus = corpus_of(sf001)
    received = {r["request_id"]: r["received_at"] for r in pq.read_table(f"{sf001}/chat_requests.parquet").to_pylist()}
    want = {}
    for rid, obj in valid_rows(sf001).items():
        ts = received[rid].astimezone(dt.timezone.utc) if received[rid].tzinfo else received[rid]
        key = (ts.date(), obj.get("feature", "qa"))
        hit = py_docs(obj["message"], corpus)[0] is not None
        n, m = want.get(key, (0, 0))
        want[key] = (n + 1, m + hit)
    got = {(r.day, r.feature): (r.requests, r.matched) for r in plans.retrieval_hit_rate(spark, sf001).collect()}
    assert got == want and any(m for _, m in got.values())


def test_stored_events_use_the_event_log_layout(spark, sf0001, tmp_path):
    from chatlens.sources.tables import LOG_COLUMNS
    out = str(tmp_path / "serve-layout")
    plans.serve_chat_requests(spark, sf0001, out=out)
    stored = spark.read.parquet(f"{out}/events")
    assert stored.columns[:len(LOG_COLUMNS)] == LOG_COLUMNS
    assert stored.where("payload.message_preview like '%@%.%'").count() == 0


def test_request_analyses_match_python(spark, sf001):
    from collections import defaultdict
    from itertools import combinations
    from statistics import fmean
    served = plans.served_requests(spark, sf001).cache()
    ok = [r for r in served.collect() if r.status == "ok" and r.cost_usd is not None]

    asked = defaultdict(lambda: defaultdict(list))
    for r in ok:
        if r.quality_score is not None and r.latency_ms is not None:
            asked[r.feature, r.message][r.model].append((r.quality_score, r.latency_ms, float(r.cost_usd)))
    pairs = defaultdict(list)
    for models in asked.values():
        for a, b in combinations(sorted(models), 2):
            means = [[fmean(x) for x in zip(*models[m])] for m in (a, b)]
            pairs[a, b].append([x for both in zip(*means) for x in both])
    compared = {(r.model_a, r.model_b): tuple(r)[2:] for r in Q.compare_models(served).collect()}
    assert compared and compared.keys() == pairs.keys()
    for key, found in compared.items():
        assert found == pytest.approx((len(pairs[key]), *map(fmean, zip(*pairs[key]))))

    seen, totals = set(), defaultdict(lambda: [0, 0, 0, 0])
    for r in sorted(ok, key=lambda r: (r.received_at, r.request_id)):
        hit = (r.model, r.feature, tuple(r.docs), r.message) in seen
        seen.add((r.model, r.feature, tuple(r.docs), r.message))
        totals[r.feature] = [x + y for x, y in zip(totals[r.feature], (1, hit, r.cost_usd, hit * r.cost_usd))]
    savings = {r.feature: (r.requests, r.hits, r.cost_usd, r.saved_usd) for r in Q.prompt_cache_savings(served).collect()}
    assert savings.keys() == totals.keys() and any(x[1] for x in savings.values())
    assert all(savings[f] == pytest.approx(tuple(map(float, totals[f]))) for f in totals)


def test_gap_words(spark):
    # Made-up messages.
    rows = [(1, "u1", "Ship my Café-order 7, ship it"), (2, "u1", "My order? mail a@b.example"), (3, "u2", "order ORDER"),
            (4, None, "no user")]
    requests = spark.createDataFrame(
        [(i, json.dumps({"user_id": u, "session_id": "s", "message": m})) for i, u, m in rows],
        "request_id long, body string").withColumns(
        {"received_at": F.lit(None).cast("timestamp"), "request_id_header": F.lit(None).cast("string")})
    corpus = spark.createDataFrame([(1, "ship", ["d"])], "priority int, keyword string, docs array<string>")
    found = {r.word: tuple(r)[1:] for r in Q.corpus_gap_words(requests, corpus).collect()}
    assert found == {"my": (1, 2, 50.0, 1), "order": (2, 3, pytest.approx(200 / 3), 2), "mail": (1, 1, 100.0, 1)}
