-- uses: page_ticks, newest_runs
WITH copies AS (
    SELECT *, try(make_timestamp(time_ms * 1000)::DATE) AS day,
           (price, qty, quote_qty, time_ms, is_buyer_maker, is_best_match)::VARCHAR AS stated
    FROM page_ticks
), loads AS (
    SELECT DISTINCT symbol, tick_id, day, run_id, ran_at
    FROM copies LEFT JOIN newest_runs USING (day)
    WHERE year(day) BETWEEN 1 AND 9999
), loaded AS (
    SELECT symbol, tick_id, loads.day, if(copies.day = loads.day, stated, NULL) AS stated_then
    FROM loads JOIN copies USING (symbol, tick_id)
    WHERE fetched_at <= ran_at
    QUALIFY row_number() OVER (PARTITION BY symbol, tick_id, loads.day ORDER BY page_id DESC, position DESC) = 1
), reloaded AS (
    SELECT symbol, tick_id, loads.day, run_id, fetched_at, if(copies.day = loads.day, stated, NULL) AS stated_now
    FROM loads JOIN copies USING (symbol, tick_id)
    QUALIFY row_number() OVER (PARTITION BY symbol, tick_id, loads.day ORDER BY page_id DESC, position DESC) = 1
)
SELECT symbol, day, run_id, count(stated_now) AS tick_count,
       count(*) FILTER (stated_now IS DISTINCT FROM stated_then) AS late_ticks,
       max(fetched_at) AS complete_at, late_ticks > 0 AS reload
FROM reloaded LEFT JOIN loaded USING (symbol, tick_id, day)
GROUP BY symbol, day, run_id
