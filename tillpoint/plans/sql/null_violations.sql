SELECT 'bills' AS table_name, 'sale_id' AS column_name, count(*) FILTER (WHERE sale_id IS NULL) AS null_count FROM bills
UNION ALL
SELECT 'bills' AS table_name, 'shop_id' AS column_name, count(*) FILTER (WHERE shop_id IS NULL) AS null_count FROM bills
UNION ALL
SELECT 'bills' AS table_name, 'invoice_no' AS column_name, count(*) FILTER (WHERE invoice_no IS NULL) AS null_count FROM bills
UNION ALL
SELECT 'bills' AS table_name, 'sale_date' AS column_name, count(*) FILTER (WHERE sale_date IS NULL) AS null_count FROM bills
UNION ALL
SELECT 'bill_lines' AS table_name, 'sale_line_item_id' AS column_name, count(*) FILTER (WHERE sale_line_item_id IS NULL) AS null_count FROM bill_lines
UNION ALL
SELECT 'bill_lines' AS table_name, 'shop_id' AS column_name, count(*) FILTER (WHERE shop_id IS NULL) AS null_count FROM bill_lines
UNION ALL
SELECT 'bill_lines' AS table_name, 'sale_id' AS column_name, count(*) FILTER (WHERE sale_id IS NULL) AS null_count FROM bill_lines
UNION ALL
SELECT 'bill_lines' AS table_name, 'qty' AS column_name, count(*) FILTER (WHERE qty IS NULL) AS null_count FROM bill_lines
UNION ALL
SELECT 'branch_setup' AS table_name, 'shop_id' AS column_name, count(*) FILTER (WHERE shop_id IS NULL) AS null_count FROM branch_setup
UNION ALL
SELECT 'branch_setup' AS table_name, 'branch_name' AS column_name, count(*) FILTER (WHERE branch_name IS NULL) AS null_count FROM branch_setup
UNION ALL
SELECT 'branch_setup' AS table_name, 'is_active' AS column_name, count(*) FILTER (WHERE is_active IS NULL) AS null_count FROM branch_setup
UNION ALL
SELECT 'category_targets' AS table_name, 'shop_id' AS column_name, count(*) FILTER (WHERE shop_id IS NULL) AS null_count FROM target_sheet WHERE kind = 'category'
UNION ALL
SELECT 'category_targets' AS table_name, 'category_id' AS column_name, count(*) FILTER (WHERE category_id IS NULL) AS null_count FROM target_sheet WHERE kind = 'category'
UNION ALL
SELECT 'category_targets' AS table_name, 'monthly_target' AS column_name, count(*) FILTER (WHERE monthly_target IS NULL) AS null_count FROM target_sheet WHERE kind = 'category'
UNION ALL
SELECT 'employee_targets' AS table_name, 'shop_id' AS column_name, count(*) FILTER (WHERE shop_id IS NULL) AS null_count FROM target_sheet WHERE kind = 'employee'
UNION ALL
SELECT 'employee_targets' AS table_name, 'employee_id' AS column_name, count(*) FILTER (WHERE employee_id IS NULL) AS null_count FROM target_sheet WHERE kind = 'employee'
UNION ALL
SELECT 'employee_targets' AS table_name, 'monthly_target' AS column_name, count(*) FILTER (WHERE monthly_target IS NULL) AS null_count FROM target_sheet WHERE kind = 'employee'
