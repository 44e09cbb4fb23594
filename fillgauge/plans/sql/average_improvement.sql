-- uses: price_improvements_corrected
WITH weighted AS (
    SELECT *, if(buy_token = 'WETH', units_bought, units_sold) AS weight FROM price_improvements_corrected
)
SELECT side, count(tx_hash) AS swap_count, count(price_improvement) AS priced,
       avg(price_improvement) AS mean_price_improvement,
       sum(price_improvement * weight::DOUBLE) / nullif(sum(weight) FILTER (price_improvement IS NOT NULL), 0)::DOUBLE
           AS weighted_price_improvement
FROM (VALUES ('buy', 'WETH'), ('sell', 'USDC'), ('all', 'WETH'), ('all', 'USDC')) sides (side, buy_token)
LEFT JOIN weighted USING (buy_token)
GROUP BY side
