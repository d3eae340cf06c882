-- Redelivered rows and re-posted bodies per day.
WITH r AS (
    SELECT strftime(timezone('UTC', received_at), '%Y-%m-%d') AS day, count(*) AS rows
    FROM app_log_posts GROUP BY ALL
),
posts AS (
    SELECT post_id, any_value(received_at) AS received_at, any_value(body) AS body
    FROM app_log_posts GROUP BY post_id
),
firsts AS (SELECT body, min(post_id) AS first_post FROM posts WHERE body IS NOT NULL GROUP BY body),
p AS (
    SELECT strftime(timezone('UTC', received_at), '%Y-%m-%d') AS day, count(*) AS distinct_posts,
           count(*) FILTER (WHERE post_id > first_post) AS reposted
    FROM posts LEFT JOIN firsts USING (body) GROUP BY ALL
)
SELECT day, rows, rows - coalesce(distinct_posts, 0) AS redelivered, coalesce(reposted, 0) AS reposted
FROM r LEFT JOIN p USING (day)
