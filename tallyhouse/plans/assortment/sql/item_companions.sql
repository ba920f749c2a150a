-- uses: stable_pairs
SELECT c_item, a_item, joint_orders, buyers, confidence, lift,
       count(*) OVER (PARTITION BY c_item) AS stable_partners
FROM stable_pairs
QUALIFY row_number() OVER (PARTITION BY c_item ORDER BY confidence DESC, joint_orders DESC, a_item) = 1
