WITH cur AS (
    SELECT * FROM bills
    QUALIFY row_number() OVER (
        PARTITION BY sale_id, shop_id, invoice_no
        ORDER BY synced_at DESC NULLS LAST, net_amount DESC NULLS LAST, sale_date DESC NULLS LAST,
                 gross_amount DESC NULLS LAST, adjustment_comments DESC NULLS LAST, employee_id DESC NULLS LAST,
                 cust_name DESC NULLS LAST, external_ref_id DESC NULLS LAST, external_ref_type DESC NULLS LAST,
                 additional_comments DESC NULLS LAST) = 1
),
arr AS (SELECT sale_id, shop_id, invoice_no, min(synced_at) AS arrival FROM bills GROUP BY ALL),
j AS (
    SELECT c.*, a.arrival > c.sale_date + INTERVAL 24 HOUR AS late
    FROM cur c JOIN arr a ON c.sale_id = a.sale_id AND c.shop_id = a.shop_id AND c.invoice_no = a.invoice_no
)
SELECT shop_id, CAST(sale_date AS DATE) AS sale_day, count(*) AS bills, count(*) FILTER (WHERE late) AS late_bills,
       coalesce(sum(net_amount) FILTER (WHERE late), 0) AS late_net
FROM j GROUP BY ALL
