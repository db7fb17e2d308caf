WITH anchor AS (SELECT max(ts) AS as_of FROM service_logs),
rows AS (SELECT * FROM service_logs WHERE ts IS NOT NULL AND ts > (SELECT as_of FROM anchor) - INTERVAL 28 DAY
         AND ts <= (SELECT as_of FROM anchor)),
facts AS (SELECT * FROM rows WHERE event = 'response_sent' AND ts IS NOT NULL AND latency_ms IS NOT NULL AND tokens_in IS NOT NULL AND tokens_out IS NOT NULL AND cost_usd IS NOT NULL),
b AS (
  SELECT 'latency_p95_ms' AS sli, v, v < 3000 AS good FROM (SELECT quantile_cont(latency_ms, 0.95) AS v FROM facts GROUP BY CAST(floor(epoch_us(ts) / 60000000) AS BIGINT))
  UNION ALL
  SELECT 'error_rate_pct', v, v < 2 FROM (
    SELECT count(*) FILTER (WHERE event = 'request_failed')::DOUBLE / count(*) * 100 AS v
    FROM rows WHERE event IN ('request_failed', 'response_sent') GROUP BY CAST(floor(epoch_us(ts) / 60000000) AS BIGINT))
  UNION ALL
  SELECT 'daily_cost_usd', v, v < 2.5 FROM (SELECT sum(cost_usd) AS v FROM facts GROUP BY DATE '1970-01-01' + CAST(floor((epoch_us(ts) + 25200000000) / 86400000000) AS INTEGER))
  UNION ALL
  SELECT 'quality_score_avg', v, v >= 0.8 FROM (SELECT round(avg(quality_score), 9) AS v FROM facts GROUP BY CAST(floor(epoch_us(ts) / 60000000) AS BIGINT))),
c AS (SELECT sli, count(*) AS buckets, count(*) FILTER (WHERE good) AS good_buckets FROM b WHERE v IS NOT NULL GROUP BY sli),
o AS (SELECT * FROM (VALUES ('latency_p95_ms', 3000.0::DOUBLE, 99.5::DOUBLE), ('error_rate_pct', 2.0, 99.0),
                            ('daily_cost_usd', 2.5, 100.0), ('quality_score_avg', 0.8, 95.0)) t(sli, objective, target_pct)),
report AS (
  SELECT o.sli, o.objective, o.target_pct, coalesce(c.buckets, 0)::BIGINT AS buckets,
         coalesce(c.good_buckets, 0)::BIGINT AS good_buckets,
         CASE WHEN coalesce(c.buckets, 0) > 0 THEN c.good_buckets::DOUBLE / c.buckets * 100 END AS attainment_pct
  FROM o LEFT JOIN c USING (sli))
SELECT *, attainment_pct >= target_pct AS met FROM report
