-- uses: first_fills_of_range as pair_swaps, paged_pair_ticks as pair_ticks, classic_matches
SELECT * FROM classic_matches
