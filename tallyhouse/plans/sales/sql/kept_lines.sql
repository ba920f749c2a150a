-- uses: judged_lines
SELECT * FROM judged_lines WHERE failed_step IS NULL
