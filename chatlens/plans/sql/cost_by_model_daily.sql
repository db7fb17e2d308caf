WITH f AS (
  SELECT DATE '1970-01-01' + CAST(floor((epoch_us(ts) + 25200000000) / 86400000000) AS INTEGER) AS day,
         model, tokens_in, tokens_out, cost_usd
  FROM service_logs
  WHERE event = 'response_sent' AND ts IS NOT NULL AND latency_ms IS NOT NULL
    AND tokens_in IS NOT NULL AND tokens_out IS NOT NULL AND cost_usd IS NOT NULL),
g AS (SELECT day, model, count(*)::BIGINT AS responses, sum(tokens_in)::BIGINT AS tokens_in,
             sum(tokens_out)::BIGINT AS tokens_out, sum(cost_usd)::DOUBLE AS cost_usd
      FROM f GROUP BY day, model)
SELECT *, CASE WHEN sum(cost_usd) OVER (PARTITION BY day) <> 0
               THEN cost_usd / sum(cost_usd) OVER (PARTITION BY day) * 100 END AS day_share_pct
FROM g
