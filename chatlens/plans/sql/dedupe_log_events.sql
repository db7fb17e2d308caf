SELECT make_timestamp(epoch_us(ts)) AS ts, level, service, event, correlation_id, env, user_id_hash, session_id, feature, model, latency_ms, tokens_in, tokens_out, cost_usd, quality_score, error_type, tool_name, duration_ms, spans, payload, count(*)::BIGINT AS copies FROM service_logs GROUP BY ALL
