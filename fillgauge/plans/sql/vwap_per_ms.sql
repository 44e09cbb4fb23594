-- uses: pair_points
SELECT ts, price FROM pair_points
