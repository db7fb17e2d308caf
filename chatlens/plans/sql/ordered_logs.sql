SELECT row_number() OVER (ORDER BY ts, correlation_id NULLS FIRST, event NULLS FIRST, level NULLS FIRST, service NULLS FIRST,
    env NULLS FIRST, user_id_hash NULLS FIRST, session_id NULLS FIRST, feature NULLS FIRST, model NULLS FIRST,
    latency_ms NULLS FIRST, tokens_in NULLS FIRST, tokens_out NULLS FIRST, cost_usd NULLS FIRST,
    quality_score NULLS FIRST, error_type NULLS FIRST, tool_name NULLS FIRST, duration_ms NULLS FIRST,
    payload.message_preview NULLS FIRST, payload.answer_preview NULLS FIRST, payload.detail NULLS FIRST,
    payload.name NULLS FIRST, payload.tracing_enabled NULLS FIRST, spans.parse NULLS FIRST,
    spans.retrieval NULLS FIRST, spans.llm_call NULLS FIRST, spans.quality_check NULLS FIRST,
    spans.post_process NULLS FIRST, spans.total NULLS FIRST)::BIGINT AS position,
       make_timestamp(epoch_us(ts)) AS ts, level, service, event, correlation_id, env, user_id_hash, session_id, feature, model, latency_ms, tokens_in, tokens_out, cost_usd, quality_score, error_type, tool_name, duration_ms, spans, payload
FROM service_logs WHERE ts IS NOT NULL
