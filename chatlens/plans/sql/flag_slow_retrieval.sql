SELECT make_timestamp(epoch_us(ts)) AS ts, correlation_id, feature, spans.retrieval AS retrieval_ms
FROM service_logs WHERE event = 'response_sent' AND spans.retrieval > 2000
