-- uses: sound_ticks
WITH traded AS (
    SELECT symbol, time_ms // 300000 * 300000 AS bar_ms,
           first(price ORDER BY time_ms, tick_id) AS opening, max(price) AS high, min(price) AS low,
           last(price ORDER BY time_ms, tick_id) AS closing, count(*) AS ticks, sum(qty) AS volume,
           sum(quote_qty)::DOUBLE / sum(qty)::DOUBLE AS vwap
    FROM sound_ticks
    WHERE price > 0
    GROUP BY symbol, bar_ms
), bars AS (
    SELECT *, last_value(closing IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY bar_ms) AS close_price
    FROM (SELECT symbol, unnest(generate_series(min(bar_ms), max(bar_ms), 300000)) AS bar_ms FROM traded GROUP BY 1)
    LEFT JOIN traded USING (symbol, bar_ms)
)
SELECT symbol, bar_ms, coalesce(opening, close_price) AS open_price, coalesce(high, close_price) AS high_price,
       coalesce(low, close_price) AS low_price, close_price, coalesce(ticks, 0) AS tick_count,
       coalesce(volume, 0) AS qty, vwap
FROM bars
