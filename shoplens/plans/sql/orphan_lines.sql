-- Lines whose order never arrived.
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
lines AS (
    SELECT m['id'] AS id, m['order_id'] AS order_id, m['sku_id'] AS sku_id, m['sku_name'] AS sku_name,
           m['order_price'] AS order_price, m['sku_num'] AS sku_num, arrived_at
    FROM maps WHERE table_name = 'order_detail' AND m['id'] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY m['id'] ORDER BY arrived_at DESC, change_id DESC, row_no DESC) = 1
),
any_orders AS (SELECT DISTINCT m['id'] AS id FROM maps WHERE table_name = 'order_info' AND m['id'] IS NOT NULL)
SELECT id AS order_detail_id, order_id, sku_id, timezone('UTC', arrived_at) AS arrived_at FROM lines
WHERE order_id IS NULL OR order_id NOT IN (SELECT id FROM any_orders)
