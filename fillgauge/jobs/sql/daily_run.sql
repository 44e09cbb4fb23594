-- uses: first_fills_of_day as pair_swaps, paged_pair_ticks as pair_ticks, classic_matches
SELECT * EXCLUDE (day) FROM classic_matches
