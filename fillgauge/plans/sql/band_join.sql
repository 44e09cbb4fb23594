-- uses: pair_swaps, pair_points
SELECT trade_ts, count(*) AS swap_count, ts, p.price, next_ts
FROM pair_swaps s LEFT JOIN pair_points p ON p.day = s.day AND ts - 10000 < trade_ts AND trade_ts < next_ts + 10000
GROUP BY ALL
