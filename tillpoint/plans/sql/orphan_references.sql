SELECT 'line_bill' AS check_name, count(*) AS orphan_rows, count(DISTINCT (c.sale_id, c.shop_id)) AS orphan_values FROM bill_lines c WHERE c.sale_id IS NOT NULL AND c.shop_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bills p WHERE p.sale_id = c.sale_id AND p.shop_id = c.shop_id)
UNION ALL
SELECT 'bill_shop' AS check_name, count(*) AS orphan_rows, count(DISTINCT c.shop_id) AS orphan_values FROM bills c WHERE c.shop_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM outlets p WHERE p.shop_id = c.shop_id)
UNION ALL
SELECT 'bill_staff' AS check_name, count(*) AS orphan_rows, count(DISTINCT c.employee_id) AS orphan_values FROM bills c WHERE c.employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff p WHERE p.shop_employee_id = c.employee_id)
UNION ALL
SELECT 'line_item' AS check_name, count(*) AS orphan_rows, count(DISTINCT c.product_item_id) AS orphan_values FROM bill_lines c WHERE c.product_item_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_map p WHERE p.product_item_id = c.product_item_id)
UNION ALL
SELECT 'item_product' AS check_name, count(*) AS orphan_rows, count(DISTINCT c.product_id) AS orphan_values FROM product_map c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_defs p WHERE p.product_id = c.product_id)
UNION ALL
SELECT 'stock_item' AS check_name, count(*) AS orphan_rows, count(DISTINCT c.product_item_id) AS orphan_values FROM shop_stock c WHERE c.product_item_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_map p WHERE p.product_item_id = c.product_item_id)
UNION ALL
SELECT 'target_branch' AS check_name, count(*) AS orphan_rows, count(DISTINCT c.shop_id) AS orphan_values FROM target_sheet c WHERE c.shop_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM branch_setup p WHERE p.shop_id = c.shop_id)
UNION ALL
SELECT 'target_staff' AS check_name, count(*) AS orphan_rows, count(DISTINCT c.employee_id) AS orphan_values FROM target_sheet c WHERE c.employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff p WHERE p.shop_employee_id = c.employee_id)
