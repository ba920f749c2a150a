-- uses: kept_lines
SELECT stock_code, sum(amount)::DOUBLE AS earned FROM kept_lines WHERE period = 'holdout' GROUP BY ALL
