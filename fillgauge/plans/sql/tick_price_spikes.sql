-- uses: distinct_ticks
WITH neighbourhoods AS (
    SELECT *, list_sort(list(price) OVER around) AS prices
    FROM distinct_ticks
    WHERE time_ms IS NOT NULL AND price > 0
    WINDOW around AS (PARTITION BY symbol ORDER BY time_ms, tick_id ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING)
), doubled AS (
    SELECT *, prices[(len(prices) + 1) // 2] + prices[len(prices) // 2 + 1] AS twice_median FROM neighbourhoods
)
SELECT symbol, tick_id, time_ms, price, twice_median::DOUBLE / 2 AS median_price,
       10000 * (price::DOUBLE / median_price - 1) AS deviation_bps
FROM doubled
WHERE abs(2 * price - twice_median) * 50 > twice_median
