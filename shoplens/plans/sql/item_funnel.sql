-- Devices per item and action, and the click-to-cart rate.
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
    SELECT itemid, mid, bool_or(evid = 'clickItem') AS c, bool_or(evid = 'addCart') AS k,
           bool_or(evid = 'addFavor') AS f, bool_or(evid = 'coupon') AS p
    FROM events WHERE itemid IS NOT NULL GROUP BY ALL
)
SELECT itemid, count(*) FILTER (WHERE c) AS clicked, count(*) FILTER (WHERE k) AS carted,
       count(*) FILTER (WHERE f) AS favoured, count(*) FILTER (WHERE p) AS couponed,
       CASE WHEN count(*) FILTER (WHERE c) > 0
            THEN (count(*) FILTER (WHERE c AND k))::DOUBLE / count(*) FILTER (WHERE c) END AS cart_rate
FROM d GROUP BY itemid
