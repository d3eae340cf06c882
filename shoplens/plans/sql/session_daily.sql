-- Sessions per day: count, devices, median length (nearest rank) and mean posts.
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
),
marked AS (
    SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800000 THEN 1 ELSE 0 END AS new_session
    FROM activity WINDOW w AS (PARTITION BY mid ORDER BY ts, post_id)
),
numbered AS (
    SELECT *, sum(new_session) OVER (PARTITION BY mid ORDER BY ts, post_id ROWS UNBOUNDED PRECEDING) AS sid
    FROM marked
),
sessions AS (
SELECT mid, min(ts) AS session_start, max(ts) AS session_end, count(*) AS posts,
       count(*) FILTER (WHERE kind = 'startup') AS startups,
       count(*) FILTER (WHERE evid = 'coupon') AS coupons,
       count(DISTINCT uid) AS accounts
FROM numbered GROUP BY mid, sid
),
dated AS (
    SELECT strftime(make_timestamp(session_start * 1000), '%Y-%m-%d') AS day, mid, posts,
           (session_end - session_start) / 1000.0 AS seconds
    FROM sessions
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY seconds) AS r, count(*) OVER (PARTITION BY day) AS n
    FROM dated
)
SELECT day, count(*) AS sessions, count(DISTINCT mid) AS devices,
       min(seconds) FILTER (WHERE r >= ceil(n * 0.5))::DOUBLE AS median_seconds,
       avg(posts)::DOUBLE AS mean_posts
FROM ranked GROUP BY day
