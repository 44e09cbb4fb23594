-- uses: market_swaps, sound_points, sound_quotes
WITH prices AS (
    SELECT symbol, 'feed ' || feed AS source, epoch_us(quoted_at) AS us, quote_id, price::DOUBLE AS price
    FROM sound_quotes
    UNION ALL
    SELECT symbol, 'exchange', ts * 1000, 0, price FROM sound_points
), offers AS (
    SELECT s.symbol, tx_hash, order_uid, trade_price, direction, p.price
    FROM market_swaps s
    LEFT JOIN prices p ON p.symbol = s.symbol AND p.us BETWEEN epoch_us(block_time) - 60000000 AND epoch_us(block_time)
    QUALIFY row_number() OVER (PARTITION BY s.symbol, tx_hash, order_uid, source ORDER BY us DESC, quote_id DESC) = 1
)
SELECT symbol, tx_hash, order_uid, trade_price, count(price) AS sources, min(price) AS low_price,
       max(price) AS high_price, median(price) AS baseline_price,
       direction * 10000 * (1 - trade_price / baseline_price) AS improvement_bps
FROM offers
GROUP BY symbol, tx_hash, order_uid, trade_price, direction
