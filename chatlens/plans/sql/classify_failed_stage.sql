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
        FROM service_logs WHERE event = 'request_failed'))
SELECT ts, correlation_id, error_type, detail, stage FROM failed
