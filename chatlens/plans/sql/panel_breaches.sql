WITH facts AS (
  SELECT make_timestamp(epoch_us(ts)) AS ts, latency_ms, payload.answer_preview AS answer_preview
  FROM service_logs
  WHERE event = 'response_sent' AND ts IS NOT NULL AND latency_ms IS NOT NULL
    AND tokens_in IS NOT NULL AND tokens_out IS NOT NULL AND cost_usd IS NOT NULL),
lat AS (SELECT date_trunc('minute', ts) AS bucket, quantile_cont(latency_ms, 0.95)::DOUBLE AS p95 FROM facts GROUP BY 1),
lat_spine AS (SELECT unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 MINUTE)) AS bucket FROM lat),
err AS (SELECT date_trunc('minute', make_timestamp(epoch_us(ts))) AS bucket, count(*) AS total,
               count(*) FILTER (WHERE level = 'error') AS errors FROM service_logs WHERE ts IS NOT NULL GROUP BY 1),
err_spine AS (SELECT unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 MINUTE)) AS bucket FROM err),
wk AS (
  SELECT d + CAST((8 - isodow(d)) % 7 AS INTEGER) AS week, count(*) AS samples,
         count(*) FILTER (WHERE doubtful) AS bad
  FROM (SELECT DATE '1970-01-01' + CAST(floor((epoch_us(ts) + 25200000000) / 86400000000) AS INTEGER) AS d,
               contains(lower(coalesce(answer_preview, '')), 'hallucination')
               OR contains(lower(coalesce(answer_preview, '')), 'made up')
               OR contains(lower(coalesce(answer_preview, '')), 'not sure')
               OR contains(lower(coalesce(answer_preview, '')), 'unknown') AS doubtful
        FROM facts) GROUP BY 1),
wk_spine AS (SELECT unnest(generate_series(min(week)::TIMESTAMP, max(week)::TIMESTAMP, INTERVAL 7 DAY))::DATE AS week FROM wk)
SELECT 'latency' AS panel, s.bucket, NULL::DATE AS week, l.p95 AS value, coalesce(l.p95 > 3000, false) AS breach
FROM lat_spine s LEFT JOIN lat l USING (bucket)
UNION ALL
SELECT 'errors', s.bucket, NULL::DATE,
       coalesce(e.errors, 0)::DOUBLE / greatest(coalesce(e.total, 0), 1) * 100,
       coalesce(e.errors, 0)::DOUBLE / greatest(coalesce(e.total, 0), 1) * 100 > 1
FROM err_spine s LEFT JOIN err e USING (bucket)
UNION ALL
SELECT 'quality', NULL::TIMESTAMP, s.week,
       100 - coalesce(w.bad, 0)::DOUBLE / greatest(coalesce(w.samples, 0), 1) * 100,
       100 - coalesce(w.bad, 0)::DOUBLE / greatest(coalesce(w.samples, 0), 1) * 100 < 95
FROM wk_spine s LEFT JOIN wk w USING (week)
