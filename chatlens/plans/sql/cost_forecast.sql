WITH f AS (
  SELECT date_trunc('minute', make_timestamp(epoch_us(ts))) AS bucket, cost_usd FROM service_logs
  WHERE event = 'response_sent' AND ts IS NOT NULL AND latency_ms IS NOT NULL
    AND tokens_in IS NOT NULL AND tokens_out IS NOT NULL AND cost_usd IS NOT NULL),
b AS (SELECT (datediff('minute', min(bucket), max(bucket)) + 1)::BIGINT AS minutes,
             sum(cost_usd)::DOUBLE AS total_cost_usd FROM f)
SELECT minutes, total_cost_usd, total_cost_usd / minutes AS mean_cost_per_minute,
       total_cost_usd + 60 * (total_cost_usd / minutes) AS forecast_1h
FROM b
