WITH intervals AS (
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
  FROM ordered o WHERE o.is_on AND NOT coalesce(o.prev, false))
SELECT name, started_at, ended_at, ended_at IS NULL AS active FROM intervals
), stages AS (
  SELECT unnest(['parse', 'retrieval', 'llm_call', 'quality_check', 'post_process']) AS stage,
         unnest([1, 2, 3, 4, 5]) AS pos
), logs AS (
  SELECT *, make_timestamp(epoch_us(ts)) AS t, event = 'response_sent' AND latency_ms IS NOT NULL
         AND tokens_in IS NOT NULL AND tokens_out IS NOT NULL AND cost_usd IS NOT NULL AS fact
  FROM service_logs WHERE ts IS NOT NULL
), inside AS (
  SELECT i.name AS incident, i.started_at, l.* FROM logs l
  JOIN intervals i ON l.t >= i.started_at AND (i.ended_at IS NULL OR l.t < i.ended_at)
), outside AS (
  SELECT * FROM logs l WHERE NOT EXISTS (
    SELECT 1 FROM intervals i WHERE l.t >= i.started_at AND (i.ended_at IS NULL OR l.t < i.ended_at))
), times AS (
  SELECT incident, started_at, stage, pos,
         avg(CASE stage WHEN 'parse' THEN spans.parse WHEN 'retrieval' THEN spans.retrieval
             WHEN 'llm_call' THEN spans.llm_call WHEN 'quality_check' THEN spans.quality_check
             ELSE spans.post_process END) AS ms
  FROM inside, stages WHERE fact GROUP BY ALL
), usual AS (
  SELECT stage, avg(CASE stage WHEN 'parse' THEN spans.parse WHEN 'retrieval' THEN spans.retrieval
             WHEN 'llm_call' THEN spans.llm_call WHEN 'quality_check' THEN spans.quality_check
             ELSE spans.post_process END) AS ms
  FROM outside, stages WHERE fact GROUP BY ALL
), slowed AS (
  SELECT incident, started_at, stage, t.ms - u.ms AS increase FROM times t JOIN usual u USING (stage)
  WHERE t.ms - u.ms IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY incident, started_at ORDER BY t.ms - u.ms DESC, pos) = 1
), errors AS (
  SELECT incident, started_at, coalesce(error_type, 'unknown') AS error_type FROM inside
  WHERE event = 'request_failed' GROUP BY incident, started_at, coalesce(error_type, 'unknown')
  QUALIFY row_number() OVER (PARTITION BY incident, started_at ORDER BY count(*) DESC, coalesce(error_type, 'unknown')) = 1
), totals AS (
  SELECT incident, started_at, count(*) FILTER (event = 'request_failed') AS failures,
         count(DISTINCT user_id_hash) FILTER (event = 'request_failed') AS users,
         avg(tokens_out) FILTER (fact) AS tokens
  FROM inside GROUP BY ALL
)
SELECT i.name, i.started_at, i.ended_at, coalesce(t.failures, 0) AS failures, coalesce(t.users, 0) AS affected_users,
       e.error_type AS top_error_type, s.stage AS slowed_stage, s.increase AS slowdown_ms,
       t.tokens / nullif((SELECT avg(tokens_out) FILTER (fact) FROM outside), 0) AS token_ratio
FROM intervals i
LEFT JOIN totals t ON t.incident = i.name AND t.started_at = i.started_at
LEFT JOIN errors e ON e.incident = i.name AND e.started_at = i.started_at
LEFT JOIN slowed s ON s.incident = i.name AND s.started_at = i.started_at
