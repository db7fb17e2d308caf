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
