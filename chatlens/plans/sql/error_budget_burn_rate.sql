WITH facts AS (
  SELECT * FROM service_logs
  WHERE event = 'response_sent' AND ts IS NOT NULL AND latency_ms IS NOT NULL
    AND tokens_in IS NOT NULL AND tokens_out IS NOT NULL AND cost_usd IS NOT NULL),
b AS (
  SELECT 'latency_p95_ms' AS sli, start, v < 3000 AS good FROM (
    SELECT date_trunc('minute', make_timestamp(epoch_us(ts))) AS start, quantile_cont(latency_ms, 0.95) AS v
    FROM facts GROUP BY 1)
  UNION ALL
  SELECT 'error_rate_pct', start, v < 2 FROM (
    SELECT date_trunc('minute', make_timestamp(epoch_us(ts))) AS start,
           count(*) FILTER (WHERE event = 'request_failed')::DOUBLE / count(*) * 100 AS v
    FROM service_logs WHERE ts IS NOT NULL AND event IN ('request_failed', 'response_sent') GROUP BY 1)
  UNION ALL
  SELECT 'daily_cost_usd', make_timestamp(epoch_us(d::TIMESTAMP)) - INTERVAL 7 HOUR, v < 2.5 FROM (
    SELECT DATE '1970-01-01' + CAST(floor((epoch_us(ts) + 25200000000) / 86400000000) AS INTEGER) AS d,
           sum(cost_usd) AS v FROM facts GROUP BY 1)
  UNION ALL
  SELECT 'quality_score_avg', start, v >= 0.8 FROM (
    SELECT date_trunc('minute', make_timestamp(epoch_us(ts))) AS start, round(avg(quality_score), 9) AS v
    FROM facts GROUP BY 1 HAVING avg(quality_score) IS NOT NULL)),
h AS (SELECT sli, date_trunc('hour', start) AS hour, count(*) AS n, count(*) FILTER (WHERE NOT good) AS bad
      FROM b GROUP BY 1, 2),
r AS (SELECT sli, hour,
             sum(n) OVER w1 AS n_short, sum(bad) OVER w1 AS bad_short,
             sum(n) OVER w6 AS n_long, sum(bad) OVER w6 AS bad_long
      FROM h
      WINDOW w1 AS (PARTITION BY sli ORDER BY hour RANGE BETWEEN INTERVAL 0 HOUR PRECEDING AND CURRENT ROW),
             w6 AS (PARTITION BY sli ORDER BY hour RANGE BETWEEN INTERVAL 5 HOUR PRECEDING AND CURRENT ROW)),
t AS (SELECT * FROM (VALUES ('latency_p95_ms', 99.5), ('error_rate_pct', 99.0), ('daily_cost_usd', 100.0),
                            ('quality_score_avg', 95.0)) x(sli, target_pct))
SELECT r.sli, r.hour + INTERVAL 1 HOUR AS hour_end, n_short::BIGINT AS n_short, bad_short::BIGINT AS bad_short,
       n_long::BIGINT AS n_long, bad_long::BIGINT AS bad_long,
       CASE WHEN 1 - target_pct / 100 > 0 THEN bad_short::DOUBLE / n_short / (1 - target_pct / 100) END AS burn_short,
       CASE WHEN 1 - target_pct / 100 > 0 THEN bad_long::DOUBLE / n_long / (1 - target_pct / 100) END AS burn_long,
       coalesce(CASE WHEN 1 - target_pct / 100 > 0 THEN
         bad_short::DOUBLE / n_short / (1 - target_pct / 100) > 14.4 AND bad_long::DOUBLE / n_long / (1 - target_pct / 100) > 6 END, false) AS page
FROM r JOIN t USING (sli)
