SELECT shop_id, branch_name, coalesce(monthly_target, 0) AS monthly_target FROM branch_setup WHERE is_active
