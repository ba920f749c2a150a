-- uses: history_users
SELECT count(*) AS users, count(*) FILTER (is_payer) AS payers,
       coalesce(sum(deposits), 0)::DOUBLE AS deposits, avg(deposits) AS arpu,
       avg(deposits) FILTER (is_payer) AS arppu
FROM history_users
