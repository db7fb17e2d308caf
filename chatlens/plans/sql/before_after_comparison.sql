WITH toggles AS (
  SELECT make_timestamp(epoch_us(ts)) AS ts, payload.name AS name, event = 'incident_enabled' AS is_on
  FROM service_logs
  WHERE event IN ('incident_enabled', 'incident_disabled') AND ts IS NOT NULL
    AND payload.name IN ('rag_slow', 'tool_fail', 'cost_spike')),
ordered AS (
  SELECT *, lag(is_on) OVER (PARTITION BY name ORDER BY ts, is_on) AS prev,
         row_number() OVER (PARTITION BY name ORDER BY ts, is_on) AS k
  FROM toggles),
intervals AS (
  SELECT o.name, o.ts AS started_at,
         (SELECT min(x.ts) FROM ordered x WHERE x.name = o.name AND x.k > o.k AND NOT x.is_on) AS ended_at
  FROM ordered o WHERE o.is_on AND NOT coalesce(o.prev, false)),
cut AS (SELECT max(started_at) AS c FROM intervals),
rows AS (SELECT CASE WHEN make_timestamp(epoch_us(ts)) < (SELECT c FROM cut) THEN 'before' ELSE 'after' END AS period,
                event, latency_ms, cost_usd, (event = 'response_sent' AND ts IS NOT NULL AND latency_ms IS NOT NULL AND tokens_in IS NOT NULL AND tokens_out IS NOT NULL AND cost_usd IS NOT NULL) AS fact FROM service_logs WHERE ts IS NOT NULL),
a AS (SELECT period, count(*) FILTER (WHERE event = 'request_received') AS requests,
             count(*) FILTER (WHERE event = 'request_failed') AS failed, count(*) FILTER (WHERE fact) AS responses,
             avg(latency_ms) FILTER (WHERE fact) AS mean_latency_ms,
             quantile_cont(latency_ms, 0.95) FILTER (WHERE fact) AS p95_latency_ms,
             sum(cost_usd) FILTER (WHERE fact) AS total_cost_usd FROM rows GROUP BY 1),
p AS (SELECT * FROM (VALUES ('before'), ('after')) t(period))
SELECT p.period, coalesce(requests, 0)::BIGINT AS requests, coalesce(failed, 0)::BIGINT AS failed,
       coalesce(responses, 0)::BIGINT AS responses,
       CASE WHEN coalesce(failed, 0) + coalesce(responses, 0) > 0 THEN failed::DOUBLE / (failed + responses) * 100 END AS error_rate_pct,
       mean_latency_ms::DOUBLE AS mean_latency_ms, p95_latency_ms::DOUBLE AS p95_latency_ms,
       coalesce(total_cost_usd, 0.0)::DOUBLE AS total_cost_usd
FROM p LEFT JOIN a USING (period)
