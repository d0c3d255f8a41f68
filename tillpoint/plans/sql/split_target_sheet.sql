WITH r AS (
    SELECT t.*,
           CASE kind WHEN 'category' THEN 'category_targets' WHEN 'employee' THEN 'employee_targets'
                     WHEN 'customer_product' THEN 'customer_product_targets' WHEN 'qr_roster' THEN 'qr_roster' END AS config_table,
           CASE
               WHEN kind NOT IN ('category', 'employee', 'customer_product', 'qr_roster') THEN 'unknown kind'
               WHEN (kind = 'category' AND (shop_id IS NULL OR category_id IS NULL OR monthly_target IS NULL))
                 OR (kind = 'employee' AND (shop_id IS NULL OR employee_id IS NULL OR monthly_target IS NULL))
                 OR (kind = 'customer_product' AND (customer_name IS NULL OR product_name IS NULL OR monthly_target IS NULL))
                 OR (kind = 'qr_roster' AND (shop_id IS NULL OR employee_id IS NULL OR employee_name IS NULL))
                 THEN 'missing field'
               WHEN shop_id IS NOT NULL AND shop_id NOT IN (SELECT shop_id FROM branch_setup WHERE shop_id IS NOT NULL)
                 THEN 'unknown branch'
           END AS reason0
    FROM target_sheet t
),
s AS (
    SELECT target_id, max(target_id) OVER (
        PARTITION BY kind,
                     CASE WHEN kind <> 'customer_product' THEN shop_id END,
                     CASE WHEN kind = 'category' THEN category_id WHEN kind IN ('employee', 'qr_roster') THEN employee_id END,
                     CASE WHEN kind = 'customer_product' THEN customer_name END,
                     CASE WHEN kind = 'customer_product' THEN product_name END) AS latest
    FROM r WHERE reason0 IS NULL
)
SELECT r.target_id, r.config_table,
       coalesce(r.reason0, CASE WHEN s.target_id < s.latest THEN 'duplicate key' END) IS NULL AS accepted,
       coalesce(r.reason0, CASE WHEN s.target_id < s.latest THEN 'duplicate key' END) AS reason
FROM r LEFT JOIN s ON r.target_id = s.target_id
