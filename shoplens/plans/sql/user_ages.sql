-- Age of every user in completed years at 2026-03-05.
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
user_imgs AS (
    SELECT change_id, row_no, arrived_at, m['id'] AS id, m['login_name'] AS login_name,
           m['user_level'] AS user_level, m['birthday'] AS birthday, m['gender'] AS gender
    FROM maps WHERE table_name = 'user_info' AND m['id'] IS NOT NULL
),
users AS (
    SELECT id, login_name, user_level, birthday, gender FROM user_imgs
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, change_id DESC, row_no DESC) = 1
)
SELECT id, birthday, (CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND strftime(TRY_CAST(birthday AS DATE), '%Y-%m-%d') = birthday
               AND TRY_CAST(birthday AS DATE) <= DATE '2026-03-05'
          THEN year(DATE '2026-03-05') - year(TRY_CAST(birthday AS DATE))
               - CASE WHEN month(DATE '2026-03-05') < month(TRY_CAST(birthday AS DATE))
                        OR (month(DATE '2026-03-05') = month(TRY_CAST(birthday AS DATE))
                            AND day(DATE '2026-03-05') < day(TRY_CAST(birthday AS DATE))) THEN 1 ELSE 0 END
     END)::INT AS age FROM users
