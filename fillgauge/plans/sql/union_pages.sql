-- uses: page_ticks
SELECT * EXCLUDE (page_id, position, symbol, fetched_at) FROM page_ticks WHERE symbol = 'ETHUSDC'
