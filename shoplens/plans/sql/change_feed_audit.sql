-- Entries, re-reads, row images and greatest delay per table and operation.
WITH per_entry AS (
    SELECT change_id, database, table_name, entry_type, event_type, count(*) AS copies,
           max(coalesce(len(after_rows), 0) + CASE WHEN event_type = 'DELETE' THEN coalesce(len(before_rows), 0) ELSE 0 END) AS images,
           max(epoch_us(arrived_at) - epoch_us(executed_at)) / 1e6 AS delay
    FROM db_changes GROUP BY ALL
)
SELECT database, table_name, entry_type, event_type, count(*) AS entries, sum(copies) - count(*) AS reread,
       sum(images)::BIGINT AS rows, max(delay)::DOUBLE AS max_delay_seconds
FROM per_entry GROUP BY ALL
