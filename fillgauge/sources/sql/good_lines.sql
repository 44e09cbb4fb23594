-- The lines of the extracts that hold a swap. A field that does not fit its type shows up as an extra null.
WITH split AS (
    SELECT line_id, run_id,
           [nullif(CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
            FOR x IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM swap_exports
    WHERE NOT starts_with(csv_line, 'block_number')
), numbers AS (
    SELECT *, [try_cast(x AS DECIMAL(38, 18)) FOR x IN f] AS d FROM split WHERE len(f) = 27
), typed AS (
    SELECT line_id, run_id, list_count(f) AS filled,
           CASE WHEN regexp_full_match(f[1], '[+-]?\d+') THEN try_cast(f[1] AS BIGINT) END AS block_number,
           try_strptime(f[2], '%Y-%m-%d')::DATE AS block_date,
           try_strptime(f[3] || '+00', '%Y-%m-%d %H:%M:%S%z') AS block_time,
           f[4] AS tx_hash, f[5] AS order_uid, f[6] AS trader, f[7] AS sell_token_address, f[8] AS sell_token,
           f[9] AS buy_token_address, f[10] AS buy_token, f[11] AS token_pair, f[12] AS order_type,
           CASE lower(f[13]) WHEN 'true' THEN true WHEN 'false' THEN false END AS partial_fill,
           d[14] AS fill_proportion, d[15] AS surplus_usd, d[16] AS units_sold, f[17] AS atoms_sold,
           d[18] AS units_bought, f[19] AS atoms_bought, d[20] AS usd_value, d[21] AS buy_price,
           d[22] AS buy_value_usd, d[23] AS sell_price, d[24] AS sell_value_usd, d[25] AS fee,
           try_cast(f[26] AS DECIMAL(38, 0)) AS fee_atoms, d[27] AS fee_usd
    FROM numbers
)
SELECT * EXCLUDE (filled)
FROM typed
WHERE tx_hash IS NOT NULL AND order_uid IS NOT NULL
  AND filled = list_count(list_value(UNPACK(COLUMNS(* EXCLUDE (line_id, run_id, filled))::VARCHAR)))
