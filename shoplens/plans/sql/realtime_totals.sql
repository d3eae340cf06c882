-- Active devices, new devices and order amount of 2026-03-05.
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
entries AS (
    SELECT change_id, any_value(database) AS database, any_value(table_name) AS table_name,
           any_value(entry_type) AS entry_type, any_value(event_type) AS event_type,
           any_value(executed_at) AS executed_at, any_value(arrived_at) AS arrived_at,
           any_value(before_rows) AS before_rows, any_value(after_rows) AS after_rows
    FROM db_changes GROUP BY change_id
),
inserts AS (
    SELECT change_id, table_name, executed_at, arrived_at,
           generate_subscripts(after_rows, 1) - 1 AS row_no, unnest(after_rows) AS img
    FROM entries
    WHERE entry_type = 'ROWDATA' AND database = 'shop' AND event_type = 'INSERT'
      AND table_name IN ('order_info', 'order_detail', 'user_info')
),
maps AS (SELECT change_id, table_name, executed_at, arrived_at, row_no, map_from_entries(img) AS m FROM inserts),
order_imgs AS (
    SELECT change_id, row_no, arrived_at,
           m['id'] AS id, m['province_id'] AS province_id, m['consignee'] AS consignee,
           m['order_comment'] AS order_comment, m['consignee_tel'] AS tel,
           m['order_status'] AS order_status, m['payment_way'] AS payment_way, m['user_id'] AS user_id,
           m['img_url'] AS img_url, m['total_amount'] AS total_amount, m['expire_time'] AS expire_time,
           m['delivery_address'] AS delivery_address, m['create_time'] AS create_time,
           m['operate_time'] AS operate_time, m['tracking_no'] AS tracking_no,
           m['parent_order_id'] AS parent_order_id, m['out_trade_no'] AS out_trade_no,
           m['trade_body'] AS trade_body
    FROM maps WHERE table_name = 'order_info'
),
orders AS (
    SELECT id, province_id, consignee, order_comment,
           CASE WHEN tel IS NULL THEN NULL WHEN length(tel) < 7 THEN '****'
                ELSE substr(tel, 1, 3) || '****' || substr(tel, 8) END AS consignee_tel,
           order_status, payment_way, user_id, img_url,
           TRY_CAST(total_amount AS DECIMAL(18, 2)) AS total_amount, expire_time, delivery_address,
           create_time, operate_time, tracking_no, parent_order_id, out_trade_no, trade_body,
           substr(create_time, 1, 10) AS create_date, substr(create_time, 12, 2) AS create_hour,
           arrived_at
    FROM order_imgs
    WHERE id IS NOT NULL
      AND regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, change_id DESC, row_no DESC) = 1
),
firsts AS (SELECT mid, min(log_date) AS first_date FROM startups GROUP BY mid)
SELECT 'dau' AS id, '新增日活' AS name, (SELECT count(*) FROM dau WHERE log_date = '2026-03-05')::DOUBLE AS value
UNION ALL
SELECT 'new_mid', '新增设备', (SELECT count(*) FROM firsts WHERE first_date = '2026-03-05')::DOUBLE
UNION ALL
SELECT 'order_amount', '新增交易额',
       (SELECT coalesce(sum(total_amount), 0) FROM orders WHERE create_date = '2026-03-05')::DOUBLE
