-- uses: arm_members
SELECT unnest(['arpu', 'arppu', 'first_deposit_rate', 'second_deposit_rate']) AS metric,
       unnest([false, false, true, true]) AS is_rate, ab_group,
       unnest([deposits, if(first_deposit OR second_deposit, deposits, NULL),
               if(registered, first_deposit::INTEGER, NULL),
               if(first_deposit, second_deposit::INTEGER, NULL)]) AS x
FROM (FROM arm_members UNION ALL BY NAME SELECT NULL AS ab_group)
