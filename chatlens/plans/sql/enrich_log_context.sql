WITH arrivals AS (
  SELECT correlation_id AS cid,
         arg_min(user_id_hash, (ts IS NULL, ts, user_id_hash)) FILTER (WHERE user_id_hash IS NOT NULL) AS u,
         arg_min(session_id, (ts IS NULL, ts, session_id)) FILTER (WHERE session_id IS NOT NULL) AS s,
         arg_min(feature, (ts IS NULL, ts, feature)) FILTER (WHERE feature IS NOT NULL) AS f,
         arg_min(model, (ts IS NULL, ts, model)) FILTER (WHERE model IS NOT NULL) AS m,
         arg_min(env, (ts IS NULL, ts, env)) FILTER (WHERE env IS NOT NULL) AS e
  FROM service_logs
  WHERE event = 'request_received' AND correlation_id IS NOT NULL AND correlation_id NOT IN ('', 'MISSING')
  GROUP BY 1)
SELECT make_timestamp(epoch_us(l.ts)) AS ts, l.level, l.service, l.event, l.correlation_id,
       coalesce(l.env, a.e, 'dev') AS env, coalesce(l.user_id_hash, a.u) AS user_id_hash,
       coalesce(l.session_id, a.s) AS session_id, coalesce(l.feature, a.f) AS feature,
       coalesce(l.model, a.m) AS model, l.latency_ms, l.tokens_in, l.tokens_out, l.cost_usd, l.quality_score,
       l.error_type, l.tool_name, l.duration_ms, l.spans, l.payload
FROM service_logs l LEFT JOIN arrivals a ON l.correlation_id = a.cid
