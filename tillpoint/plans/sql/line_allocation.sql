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
bv AS (SELECT sale_id, shop_id, sum(qty * unit_price) AS bill_value FROM lines GROUP BY ALL)
SELECT l.sale_line_item_id, l.sale_id, l.shop_id, c.invoice_no, l.product_item_id, l.qty * l.unit_price AS line_value,
       CASE WHEN bv.bill_value <> 0 THEN CAST(l.qty * l.unit_price AS DOUBLE) / CAST(bv.bill_value AS DOUBLE)
            * CAST(c.net_amount AS DOUBLE) END AS allocated_net
FROM lines l JOIN cur c ON l.sale_id = c.sale_id AND l.shop_id = c.shop_id
             JOIN bv ON l.sale_id = bv.sale_id AND l.shop_id = bv.shop_id
