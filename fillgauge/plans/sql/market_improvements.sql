-- uses: scored_swaps
SELECT symbol, tx_hash, order_uid, trade_ts, side, base_units, quote_units, trade_price,
       baseline_ts, baseline_price, diff_ms, price_improvement, improvement_bps
FROM scored_swaps
