-- uses: scored_swaps
WITH settled AS (
    SELECT *,
           CASE WHEN count(*) OVER settlement = 1 THEN 'alone'
                WHEN count(DISTINCT side) OVER settlement = 2 THEN 'netted' ELSE 'one_sided' END AS kind,
           least(sum(if(side = 'buy', base_units, 0)) OVER settlement,
                 sum(if(side = 'sell', base_units, 0)) OVER settlement) AS netted,
           row_number() OVER settlement AS seat
    FROM scored_swaps
    WINDOW settlement AS (PARTITION BY symbol, tx_hash)
)
SELECT symbol, kind, count(DISTINCT tx_hash) AS settlements, count(*) AS swap_count, sum(s.base_units) AS base_units,
       sum(netted) FILTER (seat = 1) AS netted_units, avg(improvement_bps) AS mean_bps,
       weighted_avg(improvement_bps, s.base_units::DOUBLE) AS weighted_bps
FROM settled s
GROUP BY symbol, kind
