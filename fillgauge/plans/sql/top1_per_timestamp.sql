-- uses: rank_candidates
SELECT * EXCLUDE (place) FROM rank_candidates WHERE place = 1
