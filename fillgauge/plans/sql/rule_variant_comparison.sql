-- uses: pair_matches
WITH rules AS (
    SELECT *
    FROM unnest(['own_time', 'never']) a (last_point), unnest(['nearest', 'farthest']) b (pick),
         unnest(['swap', 'timestamp']) c (grain), unnest(['both', 'buys']) d (sides),
         unnest(['all', 'priced']) e (denominator)
), weighted AS (
    SELECT *, CASE buy_token WHEN 'WETH' THEN units_bought WHEN 'USDC' THEN units_sold END AS weight FROM pair_matches
)
SELECT r.*, count(tx_hash) AS result_rows,
       sum(price_improvement * weight::DOUBLE)
           / nullif(sum(weight) FILTER (denominator = 'all' OR price_improvement IS NOT NULL), 0)::DOUBLE
           AS weighted_price_improvement
FROM rules r
LEFT JOIN weighted m
  ON m.last_point = r.last_point AND m.pick = r.pick
 AND (grain = 'swap' OR leads) AND (sides = 'both' OR buy_token = 'WETH')
GROUP BY ALL
