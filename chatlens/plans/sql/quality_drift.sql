WITH starts AS (SELECT DISTINCT make_timestamp(epoch_us(ts)) AS period_start FROM service_logs
                WHERE event = 'app_started' AND ts IS NOT NULL),
f AS (SELECT make_timestamp(epoch_us(ts)) AS ts, correlation_id, user_id_hash, session_id, coalesce(feature, 'unknown') AS feature, model, latency_ms, tokens_in, tokens_out, cost_usd, quality_score, spans.retrieval AS retrieval_ms, payload.answer_preview AS answer_preview FROM service_logs WHERE event = 'response_sent' AND ts IS NOT NULL AND latency_ms IS NOT NULL AND tokens_in IS NOT NULL AND tokens_out IS NOT NULL AND cost_usd IS NOT NULL),
t AS (SELECT f.*, s.period_start FROM f ASOF LEFT JOIN starts s ON f.ts >= s.period_start),
g AS (SELECT feature, period_start, count(*)::BIGINT AS responses, avg(quality_score) AS mean_quality,
             avg(tokens_in) AS mean_tokens_in,
             count(*) FILTER (WHERE retrieval_ms > 2000)::DOUBLE / count(*) * 100 AS slow_pct
      FROM t GROUP BY 1, 2)
SELECT *, mean_quality - lag(mean_quality) OVER (PARTITION BY feature ORDER BY period_start NULLS FIRST) AS quality_change
FROM g
