WITH sent AS (
  SELECT DISTINCT * FROM service_logs WHERE event = 'response_sent' AND ts IS NOT NULL AND latency_ms > 0
), runs AS (
  SELECT epoch_us(ts) - latency_ms * 1000 AS s, epoch_us(ts) AS e FROM sent
), flights AS (
  SELECT s, s - (s % 3600000000 + 3600000000) % 3600000000 AS h,
         (SELECT count(*) FROM runs b WHERE b.s <= a.s AND b.e > a.s) AS n FROM runs a
)
SELECT make_timestamp(h) AS hour, count(*) AS started, max(n) AS peak,
       make_timestamp(-max(struct_pack(n := n, before := -s)).before) AS peak_at
FROM flights GROUP BY h
