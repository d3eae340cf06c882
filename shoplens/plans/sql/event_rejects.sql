-- Posts meant as events that cannot be decoded: cut off, or without a usable mid.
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
tagged AS (
    SELECT post_id, received_at, collector,
           CASE WHEN body IS NULL OR body = '' THEN 'null_body'
                WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_json'
                WHEN j->>'$.type' IS NULL OR j->>'$.type' NOT IN ('startup', 'event') THEN 'other_type'
                WHEN coalesce(j->>'$.mid', '') = '' THEN 'no_mid' END AS reason
    FROM parsed
)
SELECT t.post_id, timezone('UTC', t.received_at) AS received_at, t.reason FROM tagged t JOIN parsed p USING (post_id)
WHERE (t.reason = 'not_json' AND contains(p.body, '"event"'))
   OR (t.reason = 'no_mid' AND p.j->>'$.type' = 'event')
