WITH f AS (
  SELECT DATE '1970-01-01' + CAST(floor((epoch_us(ts) + 25200000000) / 86400000000) AS INTEGER) AS d,
         contains(lower(coalesce(payload.answer_preview, '')), 'hallucination')
         OR contains(lower(coalesce(payload.answer_preview, '')), 'made up')
         OR contains(lower(coalesce(payload.answer_preview, '')), 'not sure')
         OR contains(lower(coalesce(payload.answer_preview, '')), 'unknown') AS doubtful
  FROM service_logs
  WHERE event = 'response_sent' AND ts IS NOT NULL AND latency_ms IS NOT NULL
    AND tokens_in IS NOT NULL AND tokens_out IS NOT NULL AND cost_usd IS NOT NULL),
w AS (SELECT d + CAST((8 - isodow(d)) % 7 AS INTEGER) AS week, doubtful FROM f),
agg AS (SELECT week, count(*) AS samples, count(*) FILTER (WHERE doubtful) AS bad FROM w GROUP BY 1),
spine AS (SELECT unnest(generate_series(min(week)::TIMESTAMP, max(week)::TIMESTAMP, INTERVAL 7 DAY))::DATE AS week FROM agg)
SELECT s.week, coalesce(a.samples, 0)::BIGINT AS samples, coalesce(a.bad, 0)::BIGINT AS bad,
       100 - coalesce(a.bad, 0)::DOUBLE / greatest(coalesce(a.samples, 0), 1) * 100 AS quality_pct
FROM spine s LEFT JOIN agg a USING (week)
