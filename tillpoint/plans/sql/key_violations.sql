SELECT 'bills_key' AS check_name, concat_ws('|', coalesce(CAST(sale_id AS VARCHAR), 'NULL'), coalesce(CAST(shop_id AS VARCHAR), 'NULL'), coalesce(CAST(invoice_no AS VARCHAR), 'NULL')) AS key_text, count(*) AS row_count FROM bills GROUP BY sale_id, shop_id, invoice_no HAVING count(*) > 1
UNION ALL
SELECT 'bill_lines_key' AS check_name, concat_ws('|', coalesce(CAST(sale_line_item_id AS VARCHAR), 'NULL')) AS key_text, count(*) AS row_count FROM bill_lines GROUP BY sale_line_item_id HAVING count(*) > 1
UNION ALL
SELECT 'app_orders_key' AS check_name, concat_ws('|', coalesce(CAST(id AS VARCHAR), 'NULL')) AS key_text, count(*) AS row_count FROM app_orders GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'stock_moves_key' AS check_name, concat_ws('|', coalesce(CAST(str_item_id AS VARCHAR), 'NULL')) AS key_text, count(*) AS row_count FROM stock_moves GROUP BY str_item_id HAVING count(*) > 1
UNION ALL
SELECT 'shop_stock_item' AS check_name, concat_ws('|', coalesce(CAST(shop_id AS VARCHAR), 'NULL'), coalesce(CAST(product_item_id AS VARCHAR), 'NULL')) AS key_text, count(*) AS row_count FROM shop_stock GROUP BY shop_id, product_item_id HAVING count(*) > 1
UNION ALL
SELECT 'branch_key' AS check_name, concat_ws('|', coalesce(CAST(shop_id AS VARCHAR), 'NULL')) AS key_text, count(*) AS row_count FROM branch_setup GROUP BY shop_id HAVING count(*) > 1
UNION ALL
SELECT 'category_target_key' AS check_name, concat_ws('|', coalesce(CAST(shop_id AS VARCHAR), 'NULL'), coalesce(CAST(category_id AS VARCHAR), 'NULL')) AS key_text, count(*) AS row_count FROM target_sheet WHERE kind = 'category' GROUP BY shop_id, category_id HAVING count(*) > 1
UNION ALL
SELECT 'employee_target_key' AS check_name, concat_ws('|', coalesce(CAST(shop_id AS VARCHAR), 'NULL'), coalesce(CAST(employee_id AS VARCHAR), 'NULL')) AS key_text, count(*) AS row_count FROM target_sheet WHERE kind = 'employee' GROUP BY shop_id, employee_id HAVING count(*) > 1
