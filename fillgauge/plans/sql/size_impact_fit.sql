-- uses: scored_swaps
WITH samples AS (
    SELECT symbol, improvement_bps AS y, log10(usd_value::DOUBLE) AS x
    FROM scored_swaps
    WHERE diff_ms <= 10000 AND usd_value > 0
), fits AS (
    SELECT symbol, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM samples
    GROUP BY symbol
    HAVING count(*) >= 3 AND count(DISTINCT x) > 1
)
SELECT symbol, count(*) AS swap_count, intercept, slope, sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse_bps
FROM samples LEFT JOIN fits USING (symbol)
GROUP BY ALL
