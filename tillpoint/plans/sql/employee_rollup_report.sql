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
ot AS (
    SELECT b.shop_id, o.shop_name, coalesce(s.shop_employee_id, 0) AS employee_id,
           coalesce(s.field_name, 'Online/Unassigned') AS employee_name, sum(b.net_amount) AS total_sale
    FROM b LEFT JOIN staff s ON b.employee_id = s.shop_employee_id
           LEFT JOIN outlets o ON b.shop_id = o.shop_id
    GROUP BY ALL
),
tg AS (
    SELECT shop_id, employee_id, first(monthly_target ORDER BY target_id) AS first_target
    FROM target_sheet WHERE kind = 'employee' GROUP BY ALL
)
SELECT 'employee' AS level, ot.shop_id, ot.shop_name, ot.employee_id, ot.employee_name, ot.total_sale,
       coalesce(tg.first_target, 0) AS target
FROM ot LEFT JOIN tg ON ot.shop_id = tg.shop_id AND ot.employee_id = tg.employee_id
UNION ALL
SELECT 'branch', shop_id, shop_name, NULL, NULL, sum(total_sale), NULL FROM ot GROUP BY shop_id, shop_name
