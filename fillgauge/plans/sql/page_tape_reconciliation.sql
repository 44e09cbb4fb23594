-- uses: latest_page_ticks, distinct_ticks
WITH compared AS (
    SELECT symbol, make_timestamp(coalesce(p.time_ms, t.time_ms) * 1000)::DATE AS dated,
           CASE WHEN t.tick_id IS NULL THEN 'only_pages'
                WHEN p.tick_id IS NULL THEN 'only_stored'
                WHEN (p.price, p.qty, p.quote_qty, p.time_ms, p.is_buyer_maker, p.is_best_match)
                    IS DISTINCT FROM (t.price, t.qty, t.quote_qty, t.time_ms, t.is_buyer_maker, t.is_best_match)
                    THEN 'different'
                ELSE 'equal' END AS outcome
    FROM latest_page_ticks p FULL JOIN distinct_ticks t USING (symbol, tick_id)
    WHERE symbol IN (SELECT symbol FROM tick_pages)
)
SELECT symbol, coalesce(dated::VARCHAR, 'none') AS day,
       count(*) FILTER (outcome = 'equal') AS equal_count,
       count(*) FILTER (outcome = 'different') AS different_count,
       count(*) FILTER (outcome = 'only_pages') AS only_pages,
       count(*) FILTER (outcome = 'only_stored') AS only_stored
FROM compared
GROUP BY symbol, dated
