-- uses: extractable_swaps
SELECT *
FROM extractable_swaps
WHERE day BETWEEN DATE '2024-02-25' AND DATE '2024-03-05'
QUALIFY row_number() OVER (PARTITION BY order_uid ORDER BY block_time, tx_hash) = 1
