-- uses: pair_fills
SELECT * EXCLUDE (block_month, trade_ts, day)
         REPLACE (try_cast(regexp_extract(atoms_sold, '^[0-9]+$') AS DECIMAL(38, 0)) AS atoms_sold,
                  try_cast(regexp_extract(atoms_bought, '^[0-9]+$') AS DECIMAL(38, 0)) AS atoms_bought),
       2 AS schema_version
FROM pair_fills
