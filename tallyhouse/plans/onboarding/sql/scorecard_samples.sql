-- uses: experiment_users_7d
SELECT unnest(['second_deposit_all', 'first_deposit_rate', 'second_deposit_rate', 'arpu', 'arppu'])
           AS metric,
       unnest([true, true, true, false, false]) AS is_rate, ab_group,
       unnest([second_deposit::INTEGER, if(registered, first_deposit::INTEGER, NULL),
               if(first_deposit, second_deposit::INTEGER, NULL), deposit_sum,
               if(first_deposit, deposit_sum, NULL)]) AS x
FROM (FROM experiment_users_7d UNION ALL BY NAME SELECT NULL AS ab_group)
