SELECT shop_id, branch_name,
       CASE WHEN shop_id IN (9, 21) THEN false ELSE is_active END AS is_active,
       CASE WHEN shop_id IN (9, 21) THEN NULL ELSE monthly_target END AS monthly_target
FROM branch_setup
