-- uses: page_elements, good_pages
SELECT * EXCLUDE (is_sound) FROM page_elements SEMI JOIN good_pages USING (page_id)
