-- uses: pair_swaps, pair_points
-- Every swap of the pair, scored under each combination of the rules last_point and pick.
WITH variants AS (
    SELECT *, unnest(['nearest', 'farthest']) AS pick
    FROM (
        SELECT *, unnest(['own_time', 'never']) AS last_point
        FROM (SELECT *, rank() OVER (PARTITION BY trade_ts ORDER BY order_uid, tx_hash) = 1 AS leads FROM pair_swaps)
    )
)
SELECT last_point, pick, leads, s.day, tx_hash, order_uid, trade_ts, buy_token, sell_token,
       if(buy_token = 'USDC',
          units_bought::DOUBLE / nullif(units_sold, 0)::DOUBLE,
          if([buy_token, sell_token] = ['WETH', 'USDC'], units_sold::DOUBLE / nullif(units_bought, 0)::DOUBLE, NULL))
           AS trade_price,
       p.price AS baseline_price,
       abs(trade_ts - p.ts)::DOUBLE AS diff_ms,
       if(buy_token = 'USDC', -1, 1) * (baseline_price - trade_price) AS price_improvement,
       units_bought, units_sold, p.ts AS baseline_ts
FROM variants s
LEFT JOIN pair_points p
  ON p.day = s.day
 AND p.ts - 10000 < trade_ts
 AND trade_ts < coalesce(p.next_ts, CASE last_point WHEN 'own_time' THEN p.ts END) + 10000
QUALIFY row_number() OVER (
    PARTITION BY last_point, pick, s.day, tx_hash, order_uid ORDER BY if(pick = 'nearest', diff_ms, -diff_ms), p.ts
) = 1
