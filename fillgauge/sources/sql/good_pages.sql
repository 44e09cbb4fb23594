-- uses: page_elements
SELECT page_id
FROM tick_pages
WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END
  AND page_id NOT IN (SELECT page_id FROM page_elements WHERE NOT is_sound)
