WITH agg AS (
  SELECT date_trunc('minute', make_timestamp(epoch_us(ts))) AS bucket, count(*) AS total,
         count(*) FILTER (WHERE level = 'error') AS errors
  FROM service_logs WHERE ts IS NOT NULL GROUP BY 1),
spine AS (SELECT unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 MINUTE)) AS bucket FROM agg)
SELECT s.bucket, coalesce(a.total, 0)::BIGINT AS total, coalesce(a.errors, 0)::BIGINT AS errors,
       coalesce(a.errors, 0)::DOUBLE / greatest(coalesce(a.total, 0), 1) * 100 AS error_pct
FROM spine s LEFT JOIN agg a USING (bucket)
