-- Seconds from insert to first payment per insert day, nearest-rank percentiles.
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
created AS (SELECT m['id'] AS id, min(executed_at) AS created_at FROM cm
            WHERE event_type = 'INSERT' AND m['id'] IS NOT NULL GROUP BY 1),
paid AS (SELECT m['id'] AS id, arg_min(executed_at, (executed_at, change_id)) AS paid_at FROM cm
         WHERE event_type = 'UPDATE' AND m['order_status'] = '1002' AND m['id'] IS NOT NULL GROUP BY 1),
lat AS (SELECT strftime(timezone('UTC', created_at), '%Y-%m-%d') AS create_date,
               (epoch_us(paid_at) - epoch_us(created_at)) / 1e6 AS seconds
        FROM created JOIN paid USING (id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY create_date ORDER BY seconds) AS r,
                  count(*) OVER (PARTITION BY create_date) AS n FROM lat)
SELECT create_date, count(*) AS paid_orders,
       min(seconds) FILTER (WHERE r >= ceil(n * 0.5))::DOUBLE AS p50_seconds,
       min(seconds) FILTER (WHERE r >= ceil(n * 0.9))::DOUBLE AS p90_seconds
FROM ranked GROUP BY create_date
