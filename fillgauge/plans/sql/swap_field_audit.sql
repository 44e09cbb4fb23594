-- uses: distinct_swaps
-- Atoms and units are compared as digit strings, both scaled by a further 18 places.
WITH legs AS (
    SELECT tx_hash, order_uid, unnest([atoms_sold, atoms_bought]) AS atoms, unnest([units_sold, units_bought]) AS units,
           unnest([sell_token_address, buy_token_address]) AS token_address
    FROM distinct_swaps
)
SELECT tx_hash, order_uid, 'missing_time' AS rule FROM distinct_swaps WHERE block_time IS NULL
UNION
SELECT tx_hash, order_uid, 'wrong_date' FROM distinct_swaps
WHERE day IS NOT NULL AND (block_date IS DISTINCT FROM day OR block_month IS DISTINCT FROM date_trunc('month', day))
UNION
SELECT tx_hash, order_uid, 'bad_units' FROM legs WHERE units IS NULL OR units <= 0
UNION
SELECT tx_hash, order_uid, 'wrong_pair' FROM distinct_swaps
WHERE coalesce(token_pair, '') NOT IN (buy_token || '-' || sell_token, sell_token || '-' || buy_token)
UNION
SELECT tx_hash, order_uid, 'bad_atoms' FROM legs WHERE atoms IS NULL OR NOT regexp_full_match(atoms, '[0-9]+')
UNION
SELECT tx_hash, order_uid, 'atoms_mismatch' FROM legs JOIN tokens USING (token_address)
WHERE regexp_full_match(atoms, '[0-9]+')
  AND ltrim(atoms || repeat('0', 18), '0') <> ltrim(replace(units::VARCHAR, '.', '') || repeat('0', token_decimals), '0')
UNION
SELECT tx_hash, order_uid, 'unknown_token' FROM legs ANTI JOIN tokens USING (token_address)
