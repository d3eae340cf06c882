-- Daily coupon profile per device.
WITH posts AS (
    SELECT post_id, any_value(collector) AS collector, any_value(received_at) AS received_at,
           any_value(body) AS body
    FROM app_log_posts GROUP BY post_id
),
parsed AS (
    SELECT post_id, collector, received_at, body, try_cast(body AS JSON) AS j,
           epoch_us(received_at) // 1000 AS ts,
           strftime(timezone('UTC', received_at), '%Y-%m-%d') AS log_date,
           strftime(timezone('UTC', received_at), '%H') AS log_hour
    FROM posts
),
objs AS (SELECT * FROM parsed WHERE json_type(j) = 'OBJECT'),
events AS (
    SELECT post_id, j->>'$.mid' AS mid, j->>'$.uid' AS uid, j->>'$.appid' AS appid,
           j->>'$.area' AS area, j->>'$.os' AS os, j->>'$.evid' AS evid,
           j->>'$.pgid' AS pgid, j->>'$.npgid' AS npgid, j->>'$.itemid' AS itemid,
           ts, log_date, log_hour
    FROM objs
    WHERE j->>'$.type' = 'event' AND coalesce(j->>'$.mid', '') <> ''
),
d AS (
    SELECT mid, log_date, count(*) FILTER (WHERE evid = 'coupon') AS coupons,
           count(DISTINCT uid) FILTER (WHERE evid = 'coupon') AS accounts,
           count(*) FILTER (WHERE evid = 'clickItem') AS clicks
    FROM events GROUP BY ALL
)
SELECT mid, log_date, coupons, accounts, clicks, accounts >= 3 AND clicks = 0 AS flagged FROM d WHERE coupons > 0
