WITH facts AS (
  SELECT make_timestamp(epoch_us(ts)) AS ts, latency_ms FROM service_logs
  WHERE event = 'response_sent' AND ts IS NOT NULL AND latency_ms IS NOT NULL
    AND tokens_in IS NOT NULL AND tokens_out IS NOT NULL AND cost_usd IS NOT NULL),
agg AS (
  SELECT date_trunc('minute', ts) AS bucket,
         quantile_cont(latency_ms, 0.5) AS p50, quantile_cont(latency_ms, 0.95) AS p95,
         quantile_cont(latency_ms, 0.99) AS p99
  FROM facts GROUP BY 1),
spine AS (SELECT unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 MINUTE)) AS bucket FROM agg)
SELECT s.bucket, a.p50::DOUBLE AS p50, a.p95::DOUBLE AS p95, a.p99::DOUBLE AS p99
FROM spine s LEFT JOIN agg a USING (bucket)
