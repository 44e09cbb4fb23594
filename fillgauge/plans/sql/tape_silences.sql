-- uses: distinct_swaps
WITH silences AS (
    SELECT symbol, time_ms AS start_ms, lead(time_ms) OVER (PARTITION BY symbol ORDER BY time_ms) AS end_ms
    FROM ticks
    WHERE time_ms IS NOT NULL
    QUALIFY end_ms - start_ms > 600000
), listed AS (
    SELECT symbol, epoch_us(block_time) AS us, usd_value
    FROM distinct_swaps JOIN markets
      ON buy_token = base_token AND sell_token = quote_token OR buy_token = quote_token AND sell_token = base_token
)
SELECT g.*, count(us) AS swap_count, sum(s.usd_value) AS usd_value
FROM silences g LEFT JOIN listed s ON s.symbol = g.symbol AND start_ms * 1000 < us AND us < end_ms * 1000
GROUP BY ALL
