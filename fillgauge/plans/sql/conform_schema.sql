-- uses: pair_fills
-- Swaps in the types of the raw table.
SELECT * EXCLUDE (block_month, trade_ts, day)
         REPLACE (try_cast(block_number AS INTEGER) AS block_number,
                  try_cast(round(fill_proportion) AS BIGINT) AS fill_proportion,
                  try_cast(round(fee) AS BIGINT) AS fee,
                  try_cast(fee_atoms AS BIGINT) AS fee_atoms,
                  try_cast(round(fee_usd) AS BIGINT) AS fee_usd)
FROM pair_fills
