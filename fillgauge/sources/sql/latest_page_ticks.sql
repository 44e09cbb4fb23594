-- uses: page_ticks
SELECT symbol, tick_id, price, qty, quote_qty, time_ms, is_buyer_maker, is_best_match
FROM page_ticks
QUALIFY row_number() OVER (PARTITION BY symbol, tick_id ORDER BY page_id DESC, position DESC) = 1
