-- uses: pair_fills
SELECT * FROM pair_fills WHERE block_time IS NOT NULL
