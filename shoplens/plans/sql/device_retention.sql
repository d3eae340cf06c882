-- Cohort retention over day offsets 0 to 6.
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
days AS (SELECT DISTINCT mid, log_date FROM startups),
cohort AS (SELECT mid, min(log_date) AS cohort_date FROM days GROUP BY mid),
sizes AS (SELECT cohort_date, count(*) AS cohort_devices FROM cohort GROUP BY cohort_date),
input_days AS (SELECT DISTINCT log_date FROM startups),
grid AS (
    SELECT s.cohort_date, o.day_offset, s.cohort_devices
    FROM sizes s, (SELECT range::INT AS day_offset FROM range(0, 7)) o
    WHERE strftime(CAST(s.cohort_date AS DATE) + o.day_offset, '%Y-%m-%d') IN (SELECT log_date FROM input_days)
),
ret AS (
    SELECT c.cohort_date, date_diff('day', CAST(c.cohort_date AS DATE), CAST(d.log_date AS DATE)) AS day_offset,
           count(*) AS retained
    FROM cohort c JOIN days d USING (mid) GROUP BY ALL
)
SELECT g.cohort_date, g.day_offset, g.cohort_devices, coalesce(r.retained, 0) AS retained
FROM grid g LEFT JOIN ret r USING (cohort_date, day_offset)
