-- uses: sound_quotes, sound_points
WITH errors AS (
    SELECT feed, lag_ms,
           if(p.ts > t - 10000, least(100, 10000 * abs(q.price::DOUBLE / p.price - 1)), NULL) AS error_bps
    FROM (SELECT *, epoch_us(quoted_at) // 1000 - lag_ms AS t FROM sound_quotes, range(0, 60001, 5000) l (lag_ms)) q
    ASOF LEFT JOIN sound_points p ON q.symbol = p.symbol AND q.t >= p.ts
)
SELECT feed, lag_ms, count(error_bps) AS pairs, avg(error_bps) AS mean_error_bps FROM errors GROUP BY feed, lag_ms
