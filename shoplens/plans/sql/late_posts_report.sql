-- Lateness of posts against all earlier post_ids, per collector and day.
WITH posts AS (
    SELECT post_id, any_value(collector) AS collector, any_value(received_at) AS received_at
    FROM app_log_posts GROUP BY post_id
),
lagged AS (
    SELECT collector, strftime(timezone('UTC', received_at), '%Y-%m-%d') AS day,
           greatest(coalesce(epoch_us(max(received_at) OVER (ORDER BY post_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
                             - epoch_us(received_at), 0), 0) / 1e6 AS lag
    FROM posts
)
SELECT collector, day, count(*) AS posts, count(*) FILTER (WHERE lag > 60) AS late_1m,
       count(*) FILTER (WHERE lag > 3600) AS late_1h, max(lag)::DOUBLE AS max_lag_seconds
FROM lagged GROUP BY ALL
