WITH vals AS (SELECT CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) AS m, quantile_cont(latency_ms, 0.95) AS value FROM service_logs WHERE event = 'response_sent' AND ts IS NOT NULL AND latency_ms IS NOT NULL AND tokens_in IS NOT NULL AND tokens_out IS NOT NULL AND cost_usd IS NOT NULL GROUP BY 1),
hot AS (SELECT m, value FROM vals WHERE value IS NOT NULL AND value > 5000),
grp AS (SELECT m, value, m - row_number() OVER (ORDER BY m) AS g FROM hot),
runs AS (SELECT min(m) AS s, max(m) AS e, count(*) AS n, max(value) AS worst FROM grp GROUP BY g)
SELECT 'high_latency_p95' AS rule, 'P2' AS severity, make_timestamp(s * 60000000) AS started_at,
       make_timestamp((s + 30) * 60000000) AS fired_at,
       CASE WHEN e < (SELECT max(m) FROM vals) THEN make_timestamp((e + 1) * 60000000) END AS resolved_at,
       n::BIGINT AS breach_minutes, worst::DOUBLE AS worst
FROM runs WHERE n >= 30
