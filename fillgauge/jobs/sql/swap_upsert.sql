-- uses: good_lines
WITH starting AS (
    SELECT DISTINCT * EXCLUDE (block_month) FROM swaps
), winners AS (
    SELECT * EXCLUDE (line_id)
    FROM good_lines
    QUALIFY row_number() OVER (PARTITION BY tx_hash, order_uid ORDER BY run_id DESC, line_id DESC) = 1
), changed AS (
    SELECT * EXCLUDE (run_id) FROM winners EXCEPT SELECT * FROM starting
), merged AS (
    FROM winners UNION ALL BY NAME FROM starting ANTI JOIN winners USING (tx_hash, order_uid)
)
SELECT tx_hash, order_uid, m.block_time, m.units_sold, m.units_bought, m.usd_value, m.surplus_usd, run_id,
       CASE WHEN s.tx_hash IS NULL THEN 'inserted' WHEN c.tx_hash IS NULL THEN 'unchanged' ELSE 'updated' END AS action
FROM merged m LEFT JOIN starting s USING (tx_hash, order_uid) LEFT JOIN changed c USING (tx_hash, order_uid)
