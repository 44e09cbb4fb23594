WITH timed AS (
    SELECT 'swaps' AS table_name, epoch_us(block_time) // 1000 AS ms FROM swaps
    UNION ALL
    SELECT 'ticks', time_ms FROM ticks
)
SELECT table_name, coalesce(strftime(make_timestamp(ms * 1000), '%Y-%m-%d'), 'none') AS day,
       count(*) AS row_count, min(ms) AS first_ms, max(ms) AS last_ms
FROM timed
WHERE ms IS NULL OR ms < epoch_ms(TIMESTAMP '2024-02-28 18:30:00') OR ms >= epoch_ms(TIMESTAMP '2024-03-01 00:00:00')
GROUP BY table_name, day
