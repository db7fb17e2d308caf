WITH arrivals AS (
  SELECT correlation_id AS cid, ts AS at, min(user_id_hash) AS u, min(session_id) AS s, min(feature) AS f,
         min(model) AS m, min(env) AS e
  FROM service_logs
  WHERE event = 'request_received' AND ts IS NOT NULL
    AND correlation_id IS NOT NULL AND correlation_id NOT IN ('', 'MISSING')
  GROUP BY 1, 2),
latest AS (
  SELECT l.*, a.u, a.s, a.f, a.m, a.e, coalesce(a.at >= l.ts - INTERVAL 10 MINUTE, false) AS near
  FROM service_logs l ASOF LEFT JOIN arrivals a ON l.correlation_id = a.cid AND l.ts >= a.at)
SELECT make_timestamp(epoch_us(ts)) AS ts, level, service, event, correlation_id,
       coalesce(env, CASE WHEN near THEN e END, 'dev') AS env,
       coalesce(user_id_hash, CASE WHEN near THEN u END) AS user_id_hash,
       coalesce(session_id, CASE WHEN near THEN s END) AS session_id,
       coalesce(feature, CASE WHEN near THEN f END) AS feature,
       coalesce(model, CASE WHEN near THEN m END) AS model,
       latency_ms, tokens_in, tokens_out, cost_usd, quality_score, error_type, tool_name, duration_ms, spans, payload
FROM latest
