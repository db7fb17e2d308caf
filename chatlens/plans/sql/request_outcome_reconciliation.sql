WITH a AS (
  SELECT correlation_id,
         count(*) FILTER (WHERE event = 'request_received')::BIGINT AS received,
         count(*) FILTER (WHERE event = 'response_sent')::BIGINT AS responded,
         count(*) FILTER (WHERE event = 'request_failed')::BIGINT AS failed,
         count(*) FILTER (WHERE event IN ('rag_slow', 'cost_spike'))::BIGINT AS anomalies,
         make_timestamp(epoch_us(min(ts))) AS first_ts, make_timestamp(epoch_us(max(ts))) AS last_ts
  FROM service_logs WHERE correlation_id IS NOT NULL AND correlation_id NOT IN ('', 'MISSING') GROUP BY 1)
SELECT correlation_id, received, responded, failed, anomalies,
       CASE WHEN received = 1 AND responded + failed = 1 THEN 'complete'
            WHEN received = 0 AND responded + failed >= 1 THEN 'no_arrival'
            WHEN received >= 1 AND responded + failed = 0 THEN 'no_outcome'
            ELSE 'ambiguous' END AS status, first_ts, last_ts
FROM a
