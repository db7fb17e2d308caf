WITH f AS (SELECT DATE '1970-01-01' + CAST(floor((epoch_us(ts) + 25200000000) / 86400000000) AS INTEGER) AS day, tokens_in, tokens_out, cost_usd FROM service_logs WHERE event = 'response_sent' AND ts IS NOT NULL AND latency_ms IS NOT NULL AND tokens_in IS NOT NULL AND tokens_out IS NOT NULL AND cost_usd IS NOT NULL),
a AS (SELECT day, count(*) AS responses, sum(tokens_in) AS tokens_in, sum(tokens_out) AS tokens_out,
             sum(cost_usd) AS cost_usd FROM f GROUP BY 1),
s AS (SELECT unnest(generate_series(min(day)::TIMESTAMP, max(day)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day FROM a)
SELECT s.day, coalesce(a.responses, 0)::BIGINT AS responses, coalesce(a.tokens_in, 0)::BIGINT AS tokens_in,
       coalesce(a.tokens_out, 0)::BIGINT AS tokens_out, coalesce(a.cost_usd, 0.0)::DOUBLE AS cost_usd,
       coalesce(a.cost_usd, 0.0) >= 2.5 AS over_budget
FROM s LEFT JOIN a USING (day)
