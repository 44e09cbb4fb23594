-- uses: distinct_swaps, market_swaps, sound_points
WITH quoted AS (
    SELECT base_token, min(symbol) AS symbol FROM markets WHERE quote_token = 'USDC' GROUP BY base_token
), unlisted AS (
    SELECT s.*, b.symbol AS buy_symbol, a.symbol AS sell_symbol
    FROM distinct_swaps s
    ANTI JOIN market_swaps USING (tx_hash, order_uid)
    JOIN quoted b ON b.base_token = s.buy_token
    JOIN quoted a ON a.base_token = s.sell_token
    WHERE s.block_time IS NOT NULL AND s.units_sold > 0 AND s.units_bought > 0 AND s.buy_token <> s.sell_token
)
SELECT tx_hash, order_uid, buy_token, sell_token, trade_ts,
       units_bought::DOUBLE / units_sold::DOUBLE AS trade_rate,
       sold.price / bought.price AS baseline_rate,
       if(baseline_rate IS NULL, NULL, trade_ts - least(sold.ts, bought.ts)) AS age_ms,
       10000 * (trade_rate / baseline_rate - 1) AS improvement_bps
FROM unlisted s
ASOF LEFT JOIN sound_points bought ON s.buy_symbol = bought.symbol AND s.trade_ts >= bought.ts
ASOF LEFT JOIN sound_points sold ON s.sell_symbol = sold.symbol AND s.trade_ts >= sold.ts
