-- Every JSON-object post, stamped with the collector's time and routed by type.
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
objs AS (SELECT * FROM parsed WHERE json_type(j) = 'OBJECT')
SELECT post_id,
       CASE WHEN j->>'$.type' IN ('startup', 'event') THEN j->>'$.type' END AS topic,
       log_date, ts,
       CASE WHEN json_exists(j, '$.ts')
                THEN regexp_replace(body, '^(\s*\{.*?"ts"\s*:\s*)(-?[0-9][0-9.eE+-]*|null|true|false|"(?:[^"\\]|\\.)*")', '\1' || ts::VARCHAR, 's')
            WHEN regexp_matches(body, '^\s*\{\s*\}\s*$') THEN '{"ts":' || ts::VARCHAR || '}'
            ELSE regexp_replace(body, '\}\s*$', ',"ts":' || ts::VARCHAR || '}', 's') END AS value
FROM parsed WHERE json_type(j) = 'OBJECT'
