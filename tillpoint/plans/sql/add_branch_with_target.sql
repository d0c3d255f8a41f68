SELECT shop_id, branch_name, is_active, monthly_target FROM branch_setup
UNION ALL
SELECT 42, 'Lakeside Two', true, CAST(5000000.00 AS DECIMAL(18,2))
WHERE NOT EXISTS (SELECT 1 FROM branch_setup WHERE shop_id = 42)
