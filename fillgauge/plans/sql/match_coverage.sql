-- uses: scored_swaps, sound_points
WITH days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM scored_swaps
), calendar AS (
    SELECT symbol, day, (SELECT count(*) FROM sound_points p WHERE p.symbol = m.symbol AND p.day = d.day) AS point_count
    FROM markets m, days d
)
SELECT symbol, day, point_count, count(tx_hash) AS swap_count,
       count(*) FILTER (diff_ms <= 10000) AS fresh,
       count(*) FILTER (diff_ms > 10000) AS stale,
       count(tx_hash) FILTER (diff_ms IS NULL) AS unmatched,
       max(diff_ms) AS max_diff_ms
FROM calendar LEFT JOIN scored_swaps USING (symbol, day)
GROUP BY ALL
