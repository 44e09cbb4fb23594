-- uses: distinct_swaps
-- The sound swaps of every market. A direction of 1 buys the base token, and -1 sells it.
SELECT m.symbol, s.*,
       CASE WHEN s.buy_token = m.base_token THEN 'buy' ELSE 'sell' END AS side,
       CASE side WHEN 'buy' THEN 1 ELSE -1 END AS direction,
       CASE side WHEN 'buy' THEN units_bought ELSE units_sold END AS base_units,
       CASE side WHEN 'buy' THEN units_sold ELSE units_bought END AS quote_units,
       quote_units::DOUBLE / base_units::DOUBLE AS trade_price
FROM distinct_swaps s
JOIN markets m
  ON s.buy_token = m.base_token AND s.sell_token = m.quote_token
  OR s.buy_token = m.quote_token AND s.sell_token = m.base_token
WHERE block_time IS NOT NULL AND units_sold > 0 AND units_bought > 0
