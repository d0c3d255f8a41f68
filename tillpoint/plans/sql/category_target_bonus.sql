WITH cur AS (
    SELECT * FROM bills
    QUALIFY row_number() OVER (
        PARTITION BY sale_id, shop_id, invoice_no
        ORDER BY synced_at DESC NULLS LAST, net_amount DESC NULLS LAST, sale_date DESC NULLS LAST,
                 gross_amount DESC NULLS LAST, adjustment_comments DESC NULLS LAST, employee_id DESC NULLS LAST,
                 cust_name DESC NULLS LAST, external_ref_id DESC NULLS LAST, external_ref_type DESC NULLS LAST,
                 additional_comments DESC NULLS LAST) = 1
),
b AS (
    SELECT * FROM cur
    WHERE sale_date >= TIMESTAMP '2026-01-01 00:00:00' AND sale_date <= TIMESTAMP '2026-01-31 00:00:00' AND shop_id IN (2, 3, 4, 6, 8, 10, 14) AND cust_name IS NOT NULL AND cust_name NOT IN ('Owner Family Order', 'Marketing Sample 100%', 'Return & Cancel (after prep)', 'Return & Cancel (before prep)', 'Police Discount 100%', 'Manager Meal 100%') AND (additional_comments IS NULL OR additional_comments NOT IN ('Owner Family Order', 'Return & Cancel (after prep)', 'Marketing order in day', 'Mistake', 'Order changed then returned', '100% discount owner'))
),
lines AS (SELECT DISTINCT * FROM bill_lines),
lt AS (SELECT sale_id, sum(qty * unit_price) AS line_total FROM lines GROUP BY sale_id),
alloc AS (
    SELECT b.shop_id, o.shop_name, bc.field_name, sum(l.qty) AS total_qty,
           sum(CASE WHEN lt.line_total <> 0 THEN CAST(l.qty * l.unit_price AS DOUBLE) / CAST(lt.line_total AS DOUBLE)
                    * CAST(b.net_amount AS DOUBLE) END) AS allocated_net
    FROM b JOIN lines l ON l.sale_id = b.sale_id
           JOIN barcodes bc ON l.product_item_id = bc.product_item_id AND l.product_code = bc.product_code
           JOIN lt ON lt.sale_id = b.sale_id
           LEFT JOIN outlets o ON b.shop_id = o.shop_id
    GROUP BY ALL
),
t AS (
    SELECT target_id, category_name, coalesce(monthly_target, 0) AS target,
           CASE WHEN category_name IN ('SALES - DRINKS', 'SALES - SIDE ORDER') THEN 'Quantity' ELSE 'Sale' END AS type,
           array_to_string(list_transform(list_filter(string_split_regex(replace(replace(trim(replace(replace(upper(category_name), 'SALES -', ''), 'SALES', '')), 'SIDE ORDERS', 'SIDE ORDER'), '-', ' '), ' +'), lambda w: w <> ''), lambda w: CASE w WHEN 'ROLLS' THEN 'ROLL' WHEN 'ORDERS' THEN 'ORDER' WHEN 'SIDES' THEN 'SIDE' ELSE w END), ' ') AS canon
    FROM target_sheet
    WHERE kind = 'category' AND shop_id = 2 AND category_name IN ('SALES - GRILL', 'SALES - NOODLES', 'SALES - BURGERS', 'SALES - CURRIES', 'SALES - BREADS', 'SALES - DRINKS', 'SALES - DESSERTS', 'SALES - ROLL', 'SALES - SIDE ORDER', 'SALES - BREAKFAST', 'SALES - SOUPS')
),
s AS (
    SELECT field_name, total_qty, allocated_net, array_to_string(list_transform(list_filter(string_split_regex(replace(replace(trim(replace(replace(upper(field_name), 'SALES -', ''), 'SALES', '')), 'SIDE ORDERS', 'SIDE ORDER'), '-', ' '), ' +'), lambda w: w <> ''), lambda w: CASE w WHEN 'ROLLS' THEN 'ROLL' WHEN 'ORDERS' THEN 'ORDER' WHEN 'SIDES' THEN 'SIDE' ELSE w END), ' ') AS canon
    FROM alloc
    WHERE shop_id = 2 AND field_name NOT IN ('Sales - Staff Meals', 'Combo Deals', 'Add Ons')
),
j AS (
    SELECT t.target_id, coalesce(s.field_name, t.category_name) AS product, t.target, t.type,
           coalesce(CASE WHEN t.type = 'Sale' THEN s.allocated_net ELSE CAST(s.total_qty AS DOUBLE) END, 0) AS current
    FROM t LEFT JOIN s ON t.canon = s.canon
)
SELECT target_id, product, target, type, current, CAST(target AS DOUBLE) - current AS remaining,
       CASE WHEN CAST(target AS DOUBLE) > 0 THEN CAST(current AS DOUBLE) / CAST(target AS DOUBLE) * 100 ELSE 0 END AS achievement_pct,
       CASE WHEN (CASE WHEN CAST(target AS DOUBLE) > 0 THEN CAST(current AS DOUBLE) / CAST(target AS DOUBLE) * 100 ELSE 0 END) >= 100 THEN current * 0.5 ELSE 0 END AS bonus
FROM j
