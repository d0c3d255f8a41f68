WITH cur AS (
    SELECT * FROM bills
    QUALIFY row_number() OVER (
        PARTITION BY sale_id, shop_id, invoice_no
        ORDER BY synced_at DESC NULLS LAST, net_amount DESC NULLS LAST, sale_date DESC NULLS LAST,
                 gross_amount DESC NULLS LAST, adjustment_comments DESC NULLS LAST, employee_id DESC NULLS LAST,
                 cust_name DESC NULLS LAST, external_ref_id DESC NULLS LAST, external_ref_type DESC NULLS LAST,
                 additional_comments DESC NULLS LAST) = 1
),
b AS (SELECT * FROM cur WHERE sale_date >= TIMESTAMP '2025-12-01 00:00:00' AND sale_date <= TIMESTAMP '2025-12-18 00:00:00'),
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
g AS (SELECT field_name, sum(allocated_net) AS total_sales FROM alloc GROUP BY field_name)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST, field_name) AS INTEGER) AS rank, field_name, total_sales
FROM g ORDER BY total_sales DESC NULLS LAST, field_name LIMIT 10
