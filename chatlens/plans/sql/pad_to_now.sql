WITH agg AS (
  SELECT date_trunc('minute', make_timestamp(epoch_us(ts))) AS bucket, count(*) AS requests
  FROM service_logs WHERE event = 'request_received' AND ts IS NOT NULL GROUP BY 1),
spine AS (SELECT unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 MINUTE)) AS bucket FROM agg),
series AS (SELECT s.bucket, coalesce(a.requests, 0)::BIGINT AS requests, coalesce(a.requests, 0)::DOUBLE / 60 AS qps
           FROM spine s LEFT JOIN agg a USING (bucket)),
now AS (SELECT date_trunc('minute', make_timestamp(epoch_us(max(ts)))) AS as_of FROM service_logs),
pad AS (SELECT unnest(generate_series((SELECT max(bucket) FROM series) + INTERVAL 1 MINUTE,
                                      (SELECT as_of FROM now), INTERVAL 1 MINUTE)) AS bucket)
SELECT bucket, requests, qps FROM series
UNION ALL
SELECT bucket, 0::BIGINT, 0.0::DOUBLE FROM pad
