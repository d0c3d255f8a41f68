WITH cur AS (
    SELECT * FROM bills
    QUALIFY row_number() OVER (
        PARTITION BY sale_id, shop_id, invoice_no
        ORDER BY synced_at DESC NULLS LAST, net_amount DESC NULLS LAST, sale_date DESC NULLS LAST,
                 gross_amount DESC NULLS LAST, adjustment_comments DESC NULLS LAST, employee_id DESC NULLS LAST,
                 cust_name DESC NULLS LAST, external_ref_id DESC NULLS LAST, external_ref_type DESC NULLS LAST,
                 additional_comments DESC NULLS LAST) = 1
),
lines AS (SELECT DISTINCT * FROM bill_lines),
sb AS (SELECT * FROM cur WHERE sale_date >= TIMESTAMP '2026-06-03 00:00:00' AND sale_date < TIMESTAMP '2026-07-01 00:00:00'),
sold AS (
    SELECT l.shop_id, l.product_item_id, sum(l.qty) AS sold
    FROM lines l JOIN sb ON l.sale_id = sb.sale_id AND l.shop_id = sb.shop_id
    GROUP BY ALL
)
SELECT ss.shop_inventory_id, ss.shop_id, ss.product_item_id, ss.quantity, coalesce(sold.sold, 0) AS sold_28d,
       CASE WHEN coalesce(sold.sold, 0) > 0 AND ss.quantity IS NOT NULL
            THEN CAST(ss.quantity AS DOUBLE) / (CAST(sold.sold AS DOUBLE) / 28.0) END AS cover_days
FROM shop_stock ss LEFT JOIN sold ON ss.shop_id = sold.shop_id AND ss.product_item_id = sold.product_item_id
