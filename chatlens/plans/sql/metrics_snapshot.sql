WITH f AS (SELECT * FROM service_logs WHERE event = 'response_sent' AND ts IS NOT NULL AND latency_ms IS NOT NULL AND tokens_in IS NOT NULL AND tokens_out IS NOT NULL AND cost_usd IS NOT NULL),
s AS (SELECT count(*) AS n, list_sort(list(latency_ms)) AS v, sum(cost_usd::DECIMAL(18,6)) AS cost,
             sum(tokens_in) AS tin, sum(tokens_out) AS tout,
             sum(quality_score::DECIMAL(18,6)) AS q, count(quality_score) AS qn FROM f),
e AS (SELECT map_from_entries(list((et, c))) AS m FROM (
        SELECT coalesce(error_type, 'unknown') AS et, count(*)::BIGINT AS c
        FROM service_logs WHERE event = 'request_failed' GROUP BY 1))
SELECT n::BIGINT AS traffic,
       coalesce(v[CAST(least(greatest(round_even(0.5 * n + 0.5, 0), 1), n) AS BIGINT)]::DOUBLE, 0.0) AS latency_p50,
       coalesce(v[CAST(least(greatest(round_even(0.95 * n + 0.5, 0), 1), n) AS BIGINT)]::DOUBLE, 0.0) AS latency_p95,
       coalesce(v[CAST(least(greatest(round_even(0.99 * n + 0.5, 0), 1), n) AS BIGINT)]::DOUBLE, 0.0) AS latency_p99,
       coalesce(round_even(cost / n, 4)::DOUBLE, 0.0) AS avg_cost_usd,
       coalesce(round_even(cost, 4)::DOUBLE, 0.0) AS total_cost_usd,
       coalesce(tin, 0)::BIGINT AS tokens_in_total, coalesce(tout, 0)::BIGINT AS tokens_out_total,
       coalesce(round_even(q / qn, 4)::DOUBLE, 0.0) AS quality_avg,
       coalesce((SELECT m FROM e), MAP {}::MAP(VARCHAR, BIGINT)) AS error_breakdown
FROM s
