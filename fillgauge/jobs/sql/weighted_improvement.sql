-- uses: classic_matches
SELECT sum(price_improvement * units_bought::DOUBLE) / nullif(sum(units_bought), 0)::DOUBLE AS weighted_price_improvement
FROM classic_matches
