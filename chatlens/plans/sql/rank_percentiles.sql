WITH f AS (SELECT coalesce(feature, 'unknown') AS feature, latency_ms FROM service_logs WHERE event = 'response_sent' AND ts IS NOT NULL AND latency_ms IS NOT NULL AND tokens_in IS NOT NULL AND tokens_out IS NOT NULL AND cost_usd IS NOT NULL),
g AS (SELECT feature, count(*) AS n, list_sort(list(latency_ms)) AS v FROM f GROUP BY 1)
SELECT feature, n::BIGINT AS n,
       v[CAST(least(greatest(round_even(0.5 * n + 0.5, 0), 1), n) AS BIGINT)]::DOUBLE AS p50,
       v[CAST(least(greatest(round_even(0.95 * n + 0.5, 0), 1), n) AS BIGINT)]::DOUBLE AS p95,
       v[CAST(least(greatest(round_even(0.99 * n + 0.5, 0), 1), n) AS BIGINT)]::DOUBLE AS p99
FROM g
