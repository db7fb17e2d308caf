WITH agg AS (
  SELECT date_trunc('minute', make_timestamp(epoch_us(ts))) AS bucket, sum(cost_usd) AS cost_usd
  FROM service_logs
  WHERE event = 'response_sent' AND ts IS NOT NULL AND latency_ms IS NOT NULL
    AND tokens_in IS NOT NULL AND tokens_out IS NOT NULL AND cost_usd IS NOT NULL
  GROUP BY 1),
spine AS (SELECT unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 MINUTE)) AS bucket FROM agg)
SELECT s.bucket, coalesce(a.cost_usd, 0.0)::DOUBLE AS cost_usd
FROM spine s LEFT JOIN agg a USING (bucket)
