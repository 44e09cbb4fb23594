-- uses: sound_quotes
WITH RECURSIVE closes AS (
    SELECT symbol, epoch_us(quoted_at) // 60000000 AS minute, feed,
           ln(last(price ORDER BY quoted_at, quote_id)::DOUBLE) AS log_price
    FROM sound_quotes
    GROUP BY symbol, minute, feed
    QUALIFY count(*) OVER (PARTITION BY symbol, minute) >= 3
), weights (step, feed, cells, error, weight) AS (
    SELECT DISTINCT 0, feed, 0::BIGINT, 0::DOUBLE, 1::DOUBLE FROM closes
    UNION ALL
    SELECT step + 1, feed, count(*), avg(miss), 1 / (avg(miss) + 1e-6) / sum(1 / (avg(miss) + 1e-6)) OVER ()
    FROM (
        SELECT step, feed,
               least(0.01, abs(log_price - sum(weight * log_price) OVER cell / sum(weight) OVER cell)) AS miss
        FROM weights JOIN closes USING (feed)
        WHERE step < 10
        WINDOW cell AS (PARTITION BY symbol, minute)
    )
    GROUP BY step, feed
)
SELECT feed, cells, 10000 * error AS error_bps, weight FROM weights WHERE step = 10
