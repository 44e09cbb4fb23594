-- uses: latest_page_ticks
WITH starting AS (
    SELECT DISTINCT symbol, tick_id, price, qty, quote_qty, time_ms, is_buyer_maker, is_best_match FROM ticks
), merged AS (
    SELECT symbol, tick_id, coalesce(p.price, s.price) AS price, coalesce(p.qty, s.qty) AS qty,
           coalesce(p.quote_qty, s.quote_qty) AS quote_qty, coalesce(p.time_ms, s.time_ms) AS time_ms,
           coalesce(p.is_buyer_maker, s.is_buyer_maker) AS is_buyer_maker,
           coalesce(p.is_best_match, s.is_best_match) AS is_best_match
    FROM latest_page_ticks p FULL JOIN starting s USING (symbol, tick_id)
)
SELECT m.*, CASE WHEN s.symbol IS NULL THEN 'inserted' WHEN m IS DISTINCT FROM s THEN 'updated' ELSE 'unchanged' END
           AS action
FROM merged m LEFT JOIN starting s ON s.symbol = m.symbol AND s.tick_id = m.tick_id
