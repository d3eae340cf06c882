-- Active devices, accounts and startups per day.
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
)
SELECT log_date, count(DISTINCT mid) AS active_devices, count(DISTINCT uid) AS active_accounts,
       count(*) AS startups
FROM startups GROUP BY log_date
