-- uses: conform_schema
SELECT * FROM conform_schema
