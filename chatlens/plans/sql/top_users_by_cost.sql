WITH f AS (SELECT * FROM service_logs WHERE event = 'response_sent' AND ts IS NOT NULL AND latency_ms IS NOT NULL AND tokens_in IS NOT NULL AND tokens_out IS NOT NULL AND cost_usd IS NOT NULL AND user_id_hash IS NOT NULL),
u AS (SELECT user_id_hash, count(*)::BIGINT AS responses, sum(tokens_out)::BIGINT AS tokens_out,
             sum(cost_usd) AS cost_usd FROM f GROUP BY 1),
r AS (SELECT row_number() OVER (ORDER BY cost_usd DESC, user_id_hash)::INTEGER AS rank, * FROM u)
SELECT rank, user_id_hash, responses, tokens_out, cost_usd, cost_usd / (SELECT sum(cost_usd) FROM f) * 100 AS share_pct
FROM r WHERE rank <= 10
