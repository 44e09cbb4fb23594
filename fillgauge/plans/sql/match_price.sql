-- uses: pair_matches
SELECT tx_hash, order_uid, trade_ts, baseline_ts, baseline_price
FROM pair_matches
WHERE last_point = 'never' AND pick = 'farthest'
