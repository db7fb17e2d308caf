SELECT correlation_id, make_timestamp(epoch_us(ts)) AS ts,
       coalesce(spans.parse, 0) AS parse_ms, coalesce(spans.retrieval, 0) AS retrieval_ms,
       coalesce(spans.llm_call, 0) AS llm_call_ms, coalesce(spans.quality_check, 0) AS quality_check_ms,
       coalesce(spans.post_process, 0) AS post_process_ms, coalesce(spans.total, 0) AS total_ms
FROM service_logs WHERE event = 'response_sent' AND ts IS NOT NULL AND latency_ms IS NOT NULL AND tokens_in IS NOT NULL AND tokens_out IS NOT NULL AND cost_usd IS NOT NULL AND spans IS NOT NULL
