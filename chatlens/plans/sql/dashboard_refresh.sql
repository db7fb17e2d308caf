WITH rows AS (SELECT * FROM service_logs WHERE ts IS NOT NULL),
facts AS (
  SELECT ts, latency_ms,
         DATE '1970-01-01' + CAST(floor((epoch_us(ts) + 25200000000) / 86400000000) AS INTEGER) AS d,
         contains(lower(coalesce(payload.answer_preview, '')), 'hallucination')
         OR contains(lower(coalesce(payload.answer_preview, '')), 'made up')
         OR contains(lower(coalesce(payload.answer_preview, '')), 'not sure')
         OR contains(lower(coalesce(payload.answer_preview, '')), 'unknown') AS doubtful
  FROM rows
  WHERE event = 'response_sent' AND latency_ms IS NOT NULL AND tokens_in IS NOT NULL
    AND tokens_out IS NOT NULL AND cost_usd IS NOT NULL),
weeks AS (
  SELECT d + CAST((8 - isodow(d)) % 7 AS INTEGER) AS week, count(*) AS samples,
         count(*) FILTER (WHERE doubtful) AS bad FROM facts GROUP BY 1),
latest AS (SELECT 100 - bad::DOUBLE / greatest(samples, 1) * 100 AS q FROM weeks ORDER BY week DESC LIMIT 1)
SELECT (SELECT count(*) FROM rows WHERE event = 'request_received')::BIGINT AS requests,
       (SELECT count(*) FROM rows WHERE level = 'error')::BIGINT AS error_lines,
       coalesce((SELECT avg(latency_ms) FROM facts), 0.0)::DOUBLE AS mean_latency_ms,
       coalesce((SELECT q FROM latest), 100.0)::DOUBLE AS latest_quality_pct
