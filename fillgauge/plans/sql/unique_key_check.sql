SELECT 'swaps' AS table_name, order_uid AS key_value, count(*) AS row_count, count(DISTINCT s) AS distinct_rows,
       count(DISTINCT epoch_us(block_time) // 86400000000) AS distinct_days
FROM swaps s
GROUP BY order_uid
HAVING count(*) > 1
UNION ALL
SELECT 'ticks', symbol || ':' || tick_id, count(*), count(DISTINCT t), count(DISTINCT time_ms // 86400000)
FROM ticks t
GROUP BY symbol, tick_id
HAVING count(*) > 1
