SELECT session_id,
       min(user_id_hash) FILTER (WHERE ts IS NOT NULL) AS user_id_hash,
       count(*) FILTER (WHERE ts IS NOT NULL AND event = 'request_received')::BIGINT AS requests,
       count(*) FILTER (WHERE event = 'response_sent' AND ts IS NOT NULL AND latency_ms IS NOT NULL AND tokens_in IS NOT NULL AND tokens_out IS NOT NULL AND cost_usd IS NOT NULL)::BIGINT AS responses,
       count(*) FILTER (WHERE ts IS NOT NULL AND event = 'request_failed')::BIGINT AS failures,
       make_timestamp(epoch_us(min(ts))) AS first_ts, make_timestamp(epoch_us(max(ts))) AS last_ts,
       coalesce(sum(tokens_in) FILTER (WHERE event = 'response_sent' AND ts IS NOT NULL AND latency_ms IS NOT NULL AND tokens_in IS NOT NULL AND tokens_out IS NOT NULL AND cost_usd IS NOT NULL), 0)::BIGINT AS tokens_in,
       coalesce(sum(tokens_out) FILTER (WHERE event = 'response_sent' AND ts IS NOT NULL AND latency_ms IS NOT NULL AND tokens_in IS NOT NULL AND tokens_out IS NOT NULL AND cost_usd IS NOT NULL), 0)::BIGINT AS tokens_out,
       coalesce(sum(cost_usd) FILTER (WHERE event = 'response_sent' AND ts IS NOT NULL AND latency_ms IS NOT NULL AND tokens_in IS NOT NULL AND tokens_out IS NOT NULL AND cost_usd IS NOT NULL), 0.0)::DOUBLE AS cost_usd
FROM service_logs WHERE session_id IS NOT NULL GROUP BY session_id
