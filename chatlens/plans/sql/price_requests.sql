SELECT make_timestamp(epoch_us(ts)) AS ts, correlation_id, model, tokens_in, tokens_out,
       ((3 * tokens_in + 15 * tokens_out)::DECIMAL(38,0) / 1000000)::DECIMAL(18,6) AS cost_usd,
       cost_usd AS logged_cost_usd,
       cost_usd IS NULL OR abs(cost_usd - (3 * tokens_in + 15 * tokens_out) / 1000000.0) > 0.0000005 AS mismatch
FROM service_logs WHERE event = 'response_sent' AND tokens_in IS NOT NULL AND tokens_out IS NOT NULL
