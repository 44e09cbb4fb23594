-- uses: pair_swaps
SELECT tx_hash, order_uid, trade_ts, buy_token, sell_token, units_bought, units_sold FROM pair_swaps
