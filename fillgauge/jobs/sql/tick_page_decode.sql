-- uses: page_ticks
SELECT * EXCLUDE (fetched_at) FROM page_ticks
