-- uses: scored_swaps
SELECT symbol, day, kind,
       row_number() OVER (PARTITION BY symbol, day, kind ORDER BY sign * improvement_bps, order_uid, tx_hash)::INTEGER
           AS place,
       tx_hash, order_uid, trade_price, baseline_price, improvement_bps
FROM scored_swaps, (VALUES ('best', -1), ('worst', 1)) kinds (kind, sign)
WHERE diff_ms <= 10000
QUALIFY place <= 5
