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
rows AS (SELECT row_number() OVER () AS rid, make_timestamp(epoch_us(ts)) AS ts, event, latency_ms, tokens_out, cost_usd,
                (event = 'response_sent' AND ts IS NOT NULL AND latency_ms IS NOT NULL AND tokens_in IS NOT NULL AND tokens_out IS NOT NULL AND cost_usd IS NOT NULL) AS fact FROM service_logs WHERE ts IS NOT NULL),
tagged AS (SELECT r.*, coalesce(i.name, 'none') AS incident
           FROM rows r LEFT JOIN intervals i ON i.started_at <= r.ts AND (i.ended_at IS NULL OR r.ts < i.ended_at)),
a AS (SELECT incident, count(*) FILTER (WHERE event = 'request_received') AS requests,
             count(*) FILTER (WHERE event = 'request_failed') AS failures, count(*) FILTER (WHERE fact) AS responses,
             avg(latency_ms) FILTER (WHERE fact) AS mean_latency_ms,
             quantile_cont(latency_ms, 0.95) FILTER (WHERE fact) AS p95_latency_ms,
             avg(tokens_out) FILTER (WHERE fact) AS mean_tokens_out, sum(cost_usd) FILTER (WHERE fact) AS cost_usd
      FROM tagged GROUP BY 1),
n AS (SELECT * FROM (VALUES ('rag_slow'), ('tool_fail'), ('cost_spike'), ('none')) t(incident))
SELECT n.incident, coalesce(requests, 0)::BIGINT AS requests, coalesce(failures, 0)::BIGINT AS failures,
       coalesce(responses, 0)::BIGINT AS responses, mean_latency_ms::DOUBLE AS mean_latency_ms,
       p95_latency_ms::DOUBLE AS p95_latency_ms, mean_tokens_out::DOUBLE AS mean_tokens_out,
       coalesce(cost_usd, 0.0)::DOUBLE AS cost_usd
FROM n LEFT JOIN a USING (incident)
