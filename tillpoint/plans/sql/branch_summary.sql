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
)
SELECT o.shop_id, o.shop_name, count(DISTINCT b.sale_id) AS total_sales, coalesce(sum(b.net_amount), 0) AS total_net
FROM outlets o JOIN b ON o.shop_id = b.shop_id
WHERE o.shop_id IN (2, 3, 4, 6, 8, 10, 14)
GROUP BY o.shop_id, o.shop_name
