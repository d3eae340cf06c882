-- Active devices by first-startup hour on 2026-03-05 and the day before.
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
dau AS (
    SELECT mid, log_date, log_hour, post_id, ts, uid, appid, area, os, ch, vs
    FROM startups
    QUALIFY row_number() OVER (PARTITION BY mid, log_date ORDER BY ts, post_id) = 1
),
hours AS (SELECT lpad(range::VARCHAR, 2, '0') AS hour FROM range(0, 24))
SELECT h.hour,
       (SELECT count(*) FROM dau WHERE log_date = '2026-03-04' AND log_hour = h.hour)::DOUBLE AS yesterday,
       (SELECT count(*) FROM dau WHERE log_date = '2026-03-05' AND log_hour = h.hour)::DOUBLE AS today
FROM hours h
