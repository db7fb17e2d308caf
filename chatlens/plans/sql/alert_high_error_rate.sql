WITH vals AS (
  SELECT CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) AS m, count(*) FILTER (WHERE event = 'request_failed')::DOUBLE / count(*) * 100 AS value
  FROM service_logs WHERE ts IS NOT NULL AND event IN ('request_failed', 'response_sent') GROUP BY 1),
hot AS (SELECT m, value FROM vals WHERE value IS NOT NULL AND value > 5),
grp AS (SELECT m, value, m - row_number() OVER (ORDER BY m) AS g FROM hot),
runs AS (SELECT min(m) AS s, max(m) AS e, count(*) AS n, max(value) AS worst FROM grp GROUP BY g)
SELECT 'high_error_rate' AS rule, 'P1' AS severity, make_timestamp(s * 60000000) AS started_at,
       make_timestamp((s + 5) * 60000000) AS fired_at,
       CASE WHEN e < (SELECT max(m) FROM vals) THEN make_timestamp((e + 1) * 60000000) END AS resolved_at,
       n::BIGINT AS breach_minutes, worst::DOUBLE AS worst
FROM runs WHERE n >= 5
