WITH failed AS (
  SELECT coalesce(error_type, 'unknown') AS error_type, user_id_hash, ts,
         array_to_string(list_transform(list_filter(regexp_split_to_array(
           split_part(coalesce(payload.detail, ''), chr(10), 1), '[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'),
           lambda w: w <> ''), lambda w: CASE WHEN regexp_matches(w, '[0-9]') THEN '#' ELSE w END), ' ') AS template
  FROM service_logs WHERE event = 'request_failed'
)
SELECT error_type, template, count(*) AS failures, count(DISTINCT user_id_hash) AS users,
       make_timestamp(epoch_us(min(ts))) AS first_seen, make_timestamp(epoch_us(max(ts))) AS last_seen,
       coalesce(min(ts) >= (SELECT max(ts) FROM service_logs WHERE event = 'app_started'), false) AS new_since_start
FROM failed GROUP BY error_type, template
