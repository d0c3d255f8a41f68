WITH cats AS (SELECT * FROM target_sheet WHERE kind = 'category'),
mx AS (SELECT coalesce(max(target_id), 0) AS m FROM target_sheet),
nc AS (SELECT coalesce(max(category_id), 0) + 1 AS c FROM target_sheet)
SELECT (SELECT m FROM mx) + row_number() OVER (ORDER BY shop_id) AS target_id, shop_id, (SELECT c FROM nc) AS category_id,
       'SALES - PLATTERS' AS category_name, CAST(250000.00 AS DECIMAL(18,2)) AS monthly_target, 'Sale' AS target_type,
       true AS is_active
FROM branch_setup
WHERE is_active AND NOT EXISTS (SELECT 1 FROM cats WHERE category_name = 'SALES - PLATTERS')
