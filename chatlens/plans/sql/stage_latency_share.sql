WITH f AS (SELECT spans FROM service_logs WHERE event = 'response_sent' AND ts IS NOT NULL AND latency_ms IS NOT NULL AND tokens_in IS NOT NULL AND tokens_out IS NOT NULL AND cost_usd IS NOT NULL AND spans IS NOT NULL),
t AS (SELECT count(*) AS n, sum(coalesce(spans.parse, 0)) AS s0, sum(coalesce(spans.retrieval, 0)) AS s1,
             sum(coalesce(spans.llm_call, 0)) AS s2, sum(coalesce(spans.quality_check, 0)) AS s3,
             sum(coalesce(spans.post_process, 0)) AS s4 FROM f),
u AS (SELECT 0 AS i, 'parse' AS stage, s0 AS total_ms, n FROM t UNION ALL SELECT 1, 'retrieval', s1, n FROM t
      UNION ALL SELECT 2, 'llm_call', s2, n FROM t UNION ALL SELECT 3, 'quality_check', s3, n FROM t
      UNION ALL SELECT 4, 'post_process', s4, n FROM t)
SELECT stage, total_ms::BIGINT AS total_ms, total_ms::DOUBLE / n AS mean_ms,
       CASE WHEN sum(total_ms) OVER () <> 0 THEN total_ms::DOUBLE / sum(total_ms) OVER () * 100 END AS share_pct,
       i = (SELECT i FROM u ORDER BY total_ms DESC, i LIMIT 1) AS dominant
FROM u WHERE n > 0
