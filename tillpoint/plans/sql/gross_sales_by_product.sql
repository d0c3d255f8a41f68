WITH cur AS (
    SELECT * FROM bills
    QUALIFY row_number() OVER (
        PARTITION BY sale_id, shop_id, invoice_no
        ORDER BY synced_at DESC NULLS LAST, net_amount DESC NULLS LAST, sale_date DESC NULLS LAST,
                 gross_amount DESC NULLS LAST, adjustment_comments DESC NULLS LAST, employee_id DESC NULLS LAST,
                 cust_name DESC NULLS LAST, external_ref_id DESC NULLS LAST, external_ref_type DESC NULLS LAST,
                 additional_comments DESC NULLS LAST) = 1
),
b AS (SELECT * FROM cur WHERE sale_date >= TIMESTAMP '2026-01-01 00:00:00' AND sale_date <= TIMESTAMP '2026-01-31 00:00:00'),
lines AS (SELECT DISTINCT * FROM bill_lines)
SELECT bc.field_name, sum(l.qty * l.unit_price) AS total_sales
FROM lines l JOIN b ON l.sale_id = b.sale_id JOIN barcodes bc ON l.product_item_id = bc.product_item_id
GROUP BY 1
