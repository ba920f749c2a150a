-- uses: kept_lines
SELECT * FROM kept_lines WHERE period = 'main'
