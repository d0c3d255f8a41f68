WITH cur AS (
    SELECT * FROM bills
    QUALIFY row_number() OVER (
        PARTITION BY sale_id, shop_id, invoice_no
        ORDER BY synced_at DESC NULLS LAST, net_amount DESC NULLS LAST, sale_date DESC NULLS LAST,
                 gross_amount DESC NULLS LAST, adjustment_comments DESC NULLS LAST, employee_id DESC NULLS LAST,
                 cust_name DESC NULLS LAST, external_ref_id DESC NULLS LAST, external_ref_type DESC NULLS LAST,
                 additional_comments DESC NULLS LAST) = 1
),
cb AS (
    SELECT * FROM cur
    WHERE sale_date >= TIMESTAMP '2026-01-01 00:00:00' AND sale_date <= TIMESTAMP '2026-01-31 00:00:00' AND cust_name IS NOT NULL AND cust_name NOT IN ('Owner Family Order', 'Marketing Sample 100%', 'Return & Cancel (after prep)', 'Return & Cancel (before prep)', 'Police Discount 100%', 'Manager Meal 100%') AND (additional_comments IS NULL OR additional_comments NOT IN ('Owner Family Order', 'Return & Cancel (after prep)', 'Marketing order in day', 'Mistake', 'Order changed then returned', '100% discount owner'))
),
lines AS (SELECT DISTINCT * FROM bill_lines),
fresh AS (
    SELECT pm.product_item_id, pd.item_name
    FROM product_map pm JOIN product_defs pd ON pm.product_id = pd.product_id
    WHERE starts_with(pd.item_name, 'Fresh ')
),
cps AS (
    SELECT cb.cust_name, f.item_name, sum(l.qty) AS total_qty, sum(l.qty * l.unit_price) AS total_revenue,
           sum(DISTINCT cb.net_amount) AS total_sale_amount, count(DISTINCT cb.sale_id) AS number_of_sales
    FROM cb JOIN lines l ON l.sale_id = cb.sale_id AND l.shop_id = cb.shop_id
            JOIN fresh f ON l.product_item_id = f.product_item_id
    GROUP BY ALL
)
SELECT * FROM cps
