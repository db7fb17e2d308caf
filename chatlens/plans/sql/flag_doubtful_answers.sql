SELECT make_timestamp(epoch_us(ts)) AS ts, correlation_id, coalesce(feature, 'unknown') AS feature,
       contains(lower(coalesce(payload.answer_preview, '')), 'hallucination')
       OR contains(lower(coalesce(payload.answer_preview, '')), 'made up')
       OR contains(lower(coalesce(payload.answer_preview, '')), 'not sure')
       OR contains(lower(coalesce(payload.answer_preview, '')), 'unknown') AS doubtful
FROM service_logs WHERE event = 'response_sent' AND ts IS NOT NULL AND latency_ms IS NOT NULL AND tokens_in IS NOT NULL AND tokens_out IS NOT NULL AND cost_usd IS NOT NULL
