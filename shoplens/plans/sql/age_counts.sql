-- Hits per buyer age, the 100 most frequent ages.
WITH entries AS (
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
lines AS (
    SELECT m['id'] AS id, m['order_id'] AS order_id, m['sku_id'] AS sku_id, m['sku_name'] AS sku_name,
           m['order_price'] AS order_price, m['sku_num'] AS sku_num, arrived_at
    FROM maps WHERE table_name = 'order_detail' AND m['id'] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY m['id'] ORDER BY arrived_at DESC, change_id DESC, row_no DESC) = 1
),
user_imgs AS (
    SELECT change_id, row_no, arrived_at, m['id'] AS id, m['login_name'] AS login_name,
           m['user_level'] AS user_level, m['birthday'] AS birthday, m['gender'] AS gender
    FROM maps WHERE table_name = 'user_info' AND m['id'] IS NOT NULL
),
joined AS (
    SELECT l.*, o.order_status, o.create_time, o.user_id, o.create_date, o.arrived_at AS o_arrived
    FROM lines l LEFT JOIN orders o
      ON l.order_id = o.id AND abs(epoch_us(l.arrived_at) - epoch_us(o.arrived_at)) <= 300000000
),
enriched AS (
    SELECT j.id, any_value(j.order_id) AS order_id, any_value(j.order_status) AS order_status,
           any_value(j.create_time) AS create_time, any_value(j.user_id) AS user_id,
           any_value(j.sku_id) AS sku_id, any_value(j.sku_name) AS sku_name,
           any_value(j.order_price) AS order_price, any_value(j.sku_num) AS sku_num,
           any_value(j.create_date) AS dt, any_value(j.arrived_at) AS arrived_at,
           arg_max(struct_pack(gender := u.gender, user_level := u.user_level, birthday := u.birthday),
                   (u.arrived_at, u.change_id, u.row_no)) AS u
    FROM joined j LEFT JOIN user_imgs u
      ON j.user_id = u.id AND u.arrived_at <= greatest(j.arrived_at, j.o_arrived)
    GROUP BY j.id
),
sales AS (
    SELECT id AS order_detail_id, order_id, order_status, create_time, user_id, sku_id,
           u.gender AS user_gender,
           (CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND strftime(TRY_CAST(birthday AS DATE), '%Y-%m-%d') = birthday
               AND TRY_CAST(birthday AS DATE) <= CAST(dt AS DATE)
          THEN year(CAST(dt AS DATE)) - year(TRY_CAST(birthday AS DATE))
               - CASE WHEN month(CAST(dt AS DATE)) < month(TRY_CAST(birthday AS DATE))
                        OR (month(CAST(dt AS DATE)) = month(TRY_CAST(birthday AS DATE))
                            AND day(CAST(dt AS DATE)) < day(TRY_CAST(birthday AS DATE))) THEN 1 ELSE 0 END
     END) ::INT AS user_age,
           u.user_level AS user_level, TRY_CAST(order_price AS DOUBLE) AS sku_price, sku_name, dt,
           arrived_at, sku_num, order_price
    FROM (SELECT *, u.birthday AS birthday FROM enriched)
),
hits AS (
    SELECT s.* FROM sales s, (SELECT list_distinct(regexp_extract_all(lower('手机'), '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+')) AS want) k
    WHERE s.dt = '2026-03-05' AND len(k.want) > 0 AND list_has_all(regexp_extract_all(lower(s.sku_name), '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+'), k.want)
)
SELECT user_age, count(*) AS count FROM hits WHERE user_age IS NOT NULL
GROUP BY user_age ORDER BY count DESC, user_age LIMIT 100
