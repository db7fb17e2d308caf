WITH e AS (
  SELECT coalesce(error_type, 'unknown') AS error_type FROM service_logs
  WHERE level = 'error' AND ts IS NOT NULL)
SELECT error_type, count(*)::BIGINT AS count FROM e GROUP BY 1
UNION ALL
SELECT 'none' AS error_type, 0::BIGINT AS count WHERE NOT EXISTS (SELECT 1 FROM e)
