SELECT make_timestamp(epoch_us(ts)) AS ts, correlation_id, user_id_hash, session_id,
       coalesce(feature, 'unknown') AS feature, model, latency_ms, tokens_in, tokens_out,
       cost_usd, quality_score, spans.retrieval AS retrieval_ms,
       payload.answer_preview AS answer_preview
FROM service_logs
WHERE event = 'response_sent' AND ts IS NOT NULL AND latency_ms IS NOT NULL
  AND tokens_in IS NOT NULL AND tokens_out IS NOT NULL AND cost_usd IS NOT NULL
