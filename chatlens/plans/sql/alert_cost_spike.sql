WITH cost AS (SELECT CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) AS m, sum(cost_usd) AS c FROM service_logs WHERE event = 'response_sent' AND ts IS NOT NULL AND latency_ms IS NOT NULL AND tokens_in IS NOT NULL AND tokens_out IS NOT NULL AND cost_usd IS NOT NULL GROUP BY 1),
b AS (SELECT min(m) AS t0, max(m) AS t1 FROM cost),
spine AS (SELECT unnest(range((SELECT t0 FROM b), (SELECT t1 FROM b) + 1)) AS m),
filled AS (SELECT s.m, coalesce(c.c, 0.0) AS c FROM spine s LEFT JOIN cost c USING (m)),
win AS (SELECT m, sum(c) OVER (ORDER BY m ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS hourly,
               coalesce(sum(c) OVER (ORDER BY m ROWS BETWEEN 1499 PRECEDING AND 60 PRECEDING), 0.0) / 24 AS base
        FROM filled),
vals AS (SELECT m, CASE WHEN m >= (SELECT t0 FROM b) + 1499 THEN hourly END AS value, base FROM win),
hot AS (SELECT m, value FROM vals WHERE value IS NOT NULL AND value > 2 * base),
grp AS (SELECT m, value, m - row_number() OVER (ORDER BY m) AS g FROM hot),
runs AS (SELECT min(m) AS s, max(m) AS e, count(*) AS n, max(value) AS worst FROM grp GROUP BY g)
SELECT 'cost_budget_spike' AS rule, 'P2' AS severity, make_timestamp(s * 60000000) AS started_at,
       make_timestamp((s + 15) * 60000000) AS fired_at,
       CASE WHEN e < (SELECT max(m) FROM vals) THEN make_timestamp((e + 1) * 60000000) END AS resolved_at,
       n::BIGINT AS breach_minutes, worst::DOUBLE AS worst
FROM runs WHERE n >= 15
