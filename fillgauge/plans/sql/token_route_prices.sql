-- uses: distinct_swaps
WITH RECURSIVE legs AS (
    SELECT day, lower(unnest([sell_token_address, buy_token_address])) AS token_address,
           lower(unnest([buy_token_address, sell_token_address])) AS other,
           unnest([units_sold, units_bought])::DOUBLE AS units, unnest([units_bought, units_sold])::DOUBLE AS other_units
    FROM distinct_swaps
    WHERE day IS NOT NULL AND units_sold > 0 AND units_bought > 0
      AND lower(sell_token_address) <> lower(buy_token_address)
), reached (day, token_address, hops, usdc_price, swaps_used) USING KEY (day, token_address) AS (
    SELECT DISTINCT day, token_address, 0, 1::DOUBLE, 0::BIGINT
    FROM legs
    WHERE token_address IN (SELECT lower(quote_address) FROM markets WHERE symbol = 'ETHUSDC')
    UNION ALL
    SELECT l.day, l.token_address, r.hops + 1, sum(other_units * r.usdc_price) / sum(units), count(*)
    FROM legs l
    JOIN reached r ON r.day = l.day AND r.token_address = l.other
    ANTI JOIN recurring.reached known ON known.day = l.day AND known.token_address = l.token_address
    GROUP BY l.day, l.token_address, r.hops
)
SELECT day, token_address, hops, usdc_price, coalesce(swaps_used, 0) AS swaps_used
FROM (SELECT DISTINCT day, token_address FROM legs) LEFT JOIN reached USING (day, token_address)
