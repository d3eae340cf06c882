-- Alerted devices per day and how many the risk team confirmed.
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
windowed AS (
    SELECT e.*, (e.ts // 5000) * 5000 - k.i * 5000 AS window_start
    FROM events e, (SELECT range AS i FROM range(0, 6)) k
),
activity_w AS (
    SELECT mid, window_start, window_start + 30000 AS window_end,
           coalesce(list_sort(list(DISTINCT uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL)), []) AS uids,
           coalesce(list_sort(list(DISTINCT itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL)), []) AS item_ids,
           list(evid ORDER BY ts, post_id) AS events,
           coalesce(bool_or(evid = 'clickItem'), false) AS browsed
    FROM windowed GROUP BY mid, window_start
),
alerts AS (
    SELECT mid || ':' || (window_end // 60000)::VARCHAR AS alert_id, mid, uids, item_ids, events, window_end AS ts
    FROM activity_w WHERE len(uids) >= 3 AND NOT list_contains(events, 'clickItem')
    QUALIFY row_number() OVER (PARTITION BY mid || ':' || (window_end // 60000)::VARCHAR ORDER BY window_end DESC) = 1
),
verdict AS (
    SELECT mid, arg_max(is_abuse, (reviewed_at, review_id)) AS is_abuse FROM device_reviews GROUP BY mid
),
alerted AS (SELECT DISTINCT strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS alert_date, mid FROM alerts)
SELECT alert_date, count(*) AS alerted_devices, count(v.is_abuse) AS reviewed,
       count(*) FILTER (WHERE v.is_abuse = 1) AS confirmed
FROM alerted a LEFT JOIN verdict v USING (mid) GROUP BY alert_date
