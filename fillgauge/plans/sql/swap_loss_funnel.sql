-- uses: pair_matches
WITH numbered AS (
    SELECT tx_hash, order_uid, make_timestamp(epoch_us(block_time))::DATE AS day,
           row_number() OVER (PARTITION BY tx_hash, order_uid) AS copy
    FROM swaps
    WHERE block_time IS NOT NULL
), fates AS (
    SELECT day,
           CASE WHEN copy > 1 THEN 'repeated'
                WHEN leads IS NULL THEN 'other_pair'
                WHEN NOT leads THEN 'lost_timestamp'
                WHEN buy_token IS DISTINCT FROM 'WETH' THEN 'not_weth_buy'
                WHEN baseline_ts IS NULL THEN 'unmatched'
                WHEN price_improvement IS NULL THEN 'unpriced'
                ELSE 'scored' END AS fate
    FROM numbered
    LEFT JOIN (FROM pair_matches WHERE last_point = 'never' AND pick = 'farthest') USING (day, tx_hash, order_uid)
)
SELECT day, count(*) AS input_rows,
       count(*) FILTER (fate = 'repeated') AS repeated,
       count(*) FILTER (fate = 'other_pair') AS other_pair,
       count(*) FILTER (fate = 'lost_timestamp') AS lost_timestamp,
       count(*) FILTER (fate = 'not_weth_buy') AS not_weth_buy,
       count(*) FILTER (fate = 'unmatched') AS unmatched,
       count(*) FILTER (fate = 'unpriced') AS unpriced,
       count(*) FILTER (fate = 'scored') AS scored
FROM fates
GROUP BY day
