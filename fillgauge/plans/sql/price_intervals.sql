-- uses: pair_points
SELECT ts, price, next_ts FROM pair_points
