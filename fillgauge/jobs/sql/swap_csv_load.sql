-- uses: good_lines
SELECT * FROM good_lines
