-- uses: price_improvements_corrected
SELECT tx_hash, order_uid, trade_ts, buy_token, sell_token, units_bought, units_sold, trade_price
FROM price_improvements_corrected
