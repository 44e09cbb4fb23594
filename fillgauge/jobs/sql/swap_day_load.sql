-- uses: first_fills_of_day as pair_fills, conform_schema
SELECT * FROM conform_schema
