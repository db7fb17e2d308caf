WITH failed AS (
  SELECT ts, correlation_id, error_type, detail, CASE
    WHEN contains(t, 'vector') OR contains(t, 'retriev') OR contains(t, 'rag') OR contains(t, 'search') OR contains(t, 'embed') THEN 'Retrieval'
    WHEN contains(t, 'llm') OR contains(t, 'generat') OR contains(t, 'model') OR contains(t, 'token') OR contains(t, 'api') OR contains(t, 'openai') OR contains(t, 'claude') OR contains(t, 'timeout') THEN 'LLM Call'
    WHEN contains(t, 'parse') OR contains(t, 'input') OR contains(t, 'validation') OR contains(t, 'pii') OR contains(t, 'schema') THEN 'Parse'
    WHEN contains(t, 'quality') OR contains(t, 'score') OR contains(t, 'heuristic') THEN 'Quality Check'
    ELSE error_type END AS stage
  FROM (SELECT make_timestamp(epoch_us(ts)) AS ts, correlation_id, coalesce(error_type, 'unknown') AS error_type,
               coalesce(payload.detail, '') AS detail,
               lower(coalesce(payload.detail, '') || ' ' || coalesce(error_type, 'unknown')) AS t
        FROM service_logs WHERE event = 'request_failed')),
arrivals AS (SELECT correlation_id, make_timestamp(epoch_us(ts)) AS arrival_ts FROM service_logs
             WHERE event = 'request_received' AND ts IS NOT NULL AND correlation_id IS NOT NULL),
pairs AS (
  SELECT f.correlation_id, f.ts, a.arrival_ts,
         coalesce(CAST(trunc((epoch_us(f.ts) - epoch_us(a.arrival_ts)) / 1000.0) AS BIGINT), 0) AS latency_ms,
         f.error_type, f.detail, f.stage
  FROM failed f LEFT JOIN arrivals a ON f.correlation_id = a.correlation_id
  WHERE f.ts IS NOT NULL),
catalog0 AS (
  SELECT correlation_id, make_timestamp(epoch_us(ts)) AS ts, 'success' AS status,
         coalesce(spans.total, latency_ms) AS duration_ms, NULL::VARCHAR AS error_type, 0 AS grp
  FROM service_logs WHERE event = 'response_sent' AND ts IS NOT NULL AND latency_ms IS NOT NULL AND tokens_in IS NOT NULL AND tokens_out IS NOT NULL AND cost_usd IS NOT NULL AND spans IS NOT NULL
  UNION ALL
  SELECT correlation_id, ts, 'failed', latency_ms, error_type, 1 FROM pairs),
catalog AS (
  SELECT row_number() OVER (ORDER BY grp, ts, correlation_id NULLS FIRST, duration_ms NULLS FIRST, error_type NULLS FIRST)::BIGINT AS entry_no,
         correlation_id, ts,
         strftime(ts + INTERVAL 7 HOUR, '%H:%M:%S') AS local_time, status, duration_ms::BIGINT AS duration_ms, error_type
  FROM catalog0)
SELECT DISTINCT correlation_id, ts, local_time, status, duration_ms, error_type FROM catalog
ORDER BY status = 'failed' DESC, ts DESC, correlation_id DESC NULLS LAST LIMIT 1
