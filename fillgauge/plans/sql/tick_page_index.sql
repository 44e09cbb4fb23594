-- uses: page_ticks, good_pages
WITH spans AS (
    SELECT page_id, count(position) AS tick_count,
           arg_min(tick_id, position) AS first_id, arg_min(time_ms, position) AS first_ms,
           arg_max(tick_id, position) AS last_id, arg_max(time_ms, position) AS last_ms
    FROM good_pages LEFT JOIN page_ticks USING (page_id)
    GROUP BY page_id
)
SELECT page_id, symbol, CASE WHEN tick_count > 0 THEN 'ok' WHEN tick_count = 0 THEN 'empty' ELSE 'malformed' END AS status,
       tick_count, first_id, first_ms, last_id, last_ms,
       coalesce(first_ms < epoch_ms(DATE '2024-03-01') AND last_ms >= epoch_ms(DATE '2024-02-29'), false) AS needed
FROM tick_pages LEFT JOIN spans USING (page_id)
