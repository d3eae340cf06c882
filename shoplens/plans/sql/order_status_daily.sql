-- Orders and amount per creation day and current status.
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
changes AS (
    SELECT change_id, executed_at, event_type, generate_subscripts(after_rows, 1) - 1 AS row_no,
           unnest(after_rows) AS img
    FROM entries WHERE entry_type = 'ROWDATA' AND database = 'shop' AND table_name = 'order_info'
      AND event_type IN ('INSERT', 'UPDATE')
    UNION ALL
    SELECT change_id, executed_at, event_type, generate_subscripts(before_rows, 1) - 1 AS row_no,
           unnest(before_rows) AS img
    FROM entries WHERE entry_type = 'ROWDATA' AND database = 'shop' AND table_name = 'order_info'
      AND event_type = 'DELETE'
),
cm AS (SELECT change_id, executed_at, event_type, row_no, map_from_entries(img) AS m FROM changes),
last AS (
    SELECT * FROM cm WHERE m['id'] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY m['id'] ORDER BY executed_at DESC, change_id DESC, row_no DESC) = 1
),
current AS (
    SELECT m['id'] AS id, m['order_status'] AS order_status, m['user_id'] AS user_id,
           TRY_CAST(m['total_amount'] AS DECIMAL(18, 2)) AS total_amount, m['create_time'] AS create_time,
           m['operate_time'] AS operate_time, m['tracking_no'] AS tracking_no, change_id AS last_change_id
    FROM last WHERE event_type <> 'DELETE'
)
SELECT substr(create_time, 1, 10) AS create_date, order_status, count(*) AS orders,
       coalesce(sum(total_amount), 0)::DOUBLE AS amount
FROM current
WHERE regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
GROUP BY ALL
