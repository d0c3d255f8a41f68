SELECT t.target_id, t.kind, b.branch_name,
       CASE WHEN t.kind = 'category' THEN t.category_id END AS category_id,
       CASE WHEN t.kind = 'category' THEN t.category_name END AS category_name,
       CASE WHEN t.kind = 'employee' THEN t.employee_id END AS employee_id,
       t.monthly_target
FROM target_sheet t JOIN branch_setup b ON t.shop_id = b.shop_id
WHERE t.kind IN ('category', 'employee')
