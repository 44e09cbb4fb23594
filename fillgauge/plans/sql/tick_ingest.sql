-- uses: page_ticks
SELECT * EXCLUDE (page_id, position, symbol, fetched_at), page_id
FROM page_ticks
WHERE symbol = 'ETHUSDC'
QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY page_id DESC, position DESC) = 1
    AND make_timestamp(time_ms * 1000)::DATE = DATE '2024-02-29'
