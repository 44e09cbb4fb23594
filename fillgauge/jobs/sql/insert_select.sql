-- uses: classic_matches
SELECT * FROM classic_matches
