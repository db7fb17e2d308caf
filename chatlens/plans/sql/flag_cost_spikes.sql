SELECT make_timestamp(epoch_us(ts)) AS ts, correlation_id, feature, model, tokens_out, cost_usd
FROM service_logs WHERE event = 'response_sent' AND tokens_out > 200
