-- uses: tick_page_index
SELECT * EXCLUDE (symbol, status, needed) FROM tick_page_index WHERE symbol = 'ETHUSDC' AND needed
