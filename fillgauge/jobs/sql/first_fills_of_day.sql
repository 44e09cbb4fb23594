-- uses: extractable_swaps
SELECT *
FROM extractable_swaps
WHERE day = DATE '2024-02-29'
QUALIFY row_number() OVER (PARTITION BY order_uid ORDER BY block_time, tx_hash) = 1
