-- Distinct accounts, posts, first and last ts per device.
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
startups AS (
    SELECT post_id, j->>'$.mid' AS mid, j->>'$.uid' AS uid, j->>'$.appid' AS appid,
           j->>'$.area' AS area, j->>'$.os' AS os, j->>'$.ch' AS ch, j->>'$.vs' AS vs,
           ts, log_date, log_hour
    FROM objs
    WHERE j->>'$.type' = 'startup' AND coalesce(j->>'$.mid', '') <> ''
),
events AS (
    SELECT post_id, j->>'$.mid' AS mid, j->>'$.uid' AS uid, j->>'$.appid' AS appid,
           j->>'$.area' AS area, j->>'$.os' AS os, j->>'$.evid' AS evid,
           j->>'$.pgid' AS pgid, j->>'$.npgid' AS npgid, j->>'$.itemid' AS itemid,
           ts, log_date, log_hour
    FROM objs
    WHERE j->>'$.type' = 'event' AND coalesce(j->>'$.mid', '') <> ''
),
activity AS (
    SELECT post_id, 'startup' AS kind, mid, uid, NULL AS evid, ts, log_date FROM startups
    UNION ALL
    SELECT post_id, 'event' AS kind, mid, uid, evid, ts, log_date FROM events
)
SELECT mid, count(DISTINCT uid) AS accounts, count(*) AS posts, min(ts) AS first_ts, max(ts) AS last_ts
FROM activity GROUP BY mid
