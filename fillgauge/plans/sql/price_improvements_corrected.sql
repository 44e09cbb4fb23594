-- uses: pair_matches
SELECT * EXCLUDE (last_point, pick, leads, day) FROM pair_matches WHERE last_point = 'own_time' AND pick = 'nearest'
