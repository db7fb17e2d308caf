WITH f AS (SELECT coalesce(feature, 'unknown') AS feature, model, tokens_in, tokens_out, cost_usd
           FROM service_logs WHERE event = 'response_sent' AND ts IS NOT NULL AND latency_ms IS NOT NULL AND tokens_in IS NOT NULL AND tokens_out IS NOT NULL AND cost_usd IS NOT NULL),
g AS (SELECT CASE WHEN GROUPING(model) = 0 THEN 'feature_model' ELSE 'feature' END AS level, feature, model,
             count(*) AS responses, sum(tokens_in) AS tokens_in, sum(tokens_out) AS tokens_out, sum(cost_usd) AS cost_usd
      FROM f GROUP BY GROUPING SETS ((feature, model), (feature))
      UNION ALL
      SELECT 'total', NULL, NULL, count(*), sum(tokens_in), sum(tokens_out), sum(cost_usd) FROM f)
SELECT level, feature, model, responses::BIGINT AS responses, coalesce(tokens_in, 0)::BIGINT AS tokens_in,
       coalesce(tokens_out, 0)::BIGINT AS tokens_out, coalesce(cost_usd, 0.0)::DOUBLE AS cost_usd,
       CASE WHEN coalesce(tokens_in, 0) <> 0 THEN tokens_out::DOUBLE / tokens_in END AS out_in_ratio
FROM g
