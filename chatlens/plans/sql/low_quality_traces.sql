WITH e AS (SELECT correlation_id AS eid, list_sort(list_distinct(list(error_type) FILTER (WHERE error_type IS NOT NULL))) AS error_types
           FROM service_logs WHERE level = 'error' AND correlation_id IS NOT NULL AND correlation_id NOT IN ('', 'MISSING')
           GROUP BY 1)
SELECT make_timestamp(epoch_us(ts)) AS ts, correlation_id, coalesce(feature, 'unknown') AS feature, quality_score,
       coalesce(e.error_types, []::VARCHAR[]) AS error_types
FROM service_logs JOIN e ON correlation_id = e.eid
WHERE event = 'response_sent' AND ts IS NOT NULL AND latency_ms IS NOT NULL AND tokens_in IS NOT NULL AND tokens_out IS NOT NULL AND cost_usd IS NOT NULL AND quality_score < 0.8 AND correlation_id NOT IN ('', 'MISSING')
