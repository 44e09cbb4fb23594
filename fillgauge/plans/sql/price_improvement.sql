-- uses: pair_matches
SELECT tx_hash, order_uid, buy_token, sell_token, trade_price, baseline_price, price_improvement
FROM pair_matches
WHERE last_point = 'never' AND pick = 'farthest'
