-- uses: scored_swaps
SELECT symbol, side, order_uid, count(*) AS fills, min(trade_ts) AS first_ts, max(trade_ts) AS last_ts,
       sum(s.base_units) AS base_units, sum(fill_proportion) AS filled_share,
       sum(quote_units)::DOUBLE / sum(s.base_units)::DOUBLE AS average_price,
       first(baseline_price ORDER BY trade_ts, tx_hash) AS arrival_price,
       direction * 10000 * (1 - average_price / arrival_price) AS arrival_bps,
       weighted_avg(improvement_bps, s.base_units::DOUBLE) AS weighted_bps
FROM scored_swaps s
GROUP BY symbol, side, direction, order_uid
