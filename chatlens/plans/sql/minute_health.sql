WITH rows AS (
  SELECT date_trunc('minute', make_timestamp(epoch_us(ts))) AS bucket, event, level,
         CASE WHEN event = 'response_sent' AND latency_ms IS NOT NULL AND tokens_in IS NOT NULL
                   AND tokens_out IS NOT NULL AND cost_usd IS NOT NULL THEN latency_ms END AS lat
  FROM service_logs WHERE ts IS NOT NULL),
agg AS (
  SELECT bucket, count(*) FILTER (WHERE event = 'request_received') AS requests, count(*) AS total,
         count(*) FILTER (WHERE level = 'error') AS errors,
         quantile_cont(lat, 0.5) AS p50, quantile_cont(lat, 0.95) AS p95, quantile_cont(lat, 0.99) AS p99
  FROM rows GROUP BY 1),
spine AS (SELECT unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 MINUTE)) AS bucket FROM agg)
SELECT s.bucket, coalesce(a.requests, 0)::BIGINT AS requests, coalesce(a.requests, 0)::DOUBLE / 60 AS qps,
       coalesce(a.total, 0)::BIGINT AS total, coalesce(a.errors, 0)::BIGINT AS errors,
       coalesce(a.errors, 0)::DOUBLE / greatest(coalesce(a.total, 0), 1) * 100 AS error_pct,
       a.p50::DOUBLE AS p50, a.p95::DOUBLE AS p95, a.p99::DOUBLE AS p99
FROM spine s LEFT JOIN agg a USING (bucket)
