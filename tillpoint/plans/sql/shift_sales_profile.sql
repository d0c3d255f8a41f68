WITH cur AS (
    SELECT * FROM bills
    QUALIFY row_number() OVER (
        PARTITION BY sale_id, shop_id, invoice_no
        ORDER BY synced_at DESC NULLS LAST, net_amount DESC NULLS LAST, sale_date DESC NULLS LAST,
                 gross_amount DESC NULLS LAST, adjustment_comments DESC NULLS LAST, employee_id DESC NULLS LAST,
                 cust_name DESC NULLS LAST, external_ref_id DESC NULLS LAST, external_ref_type DESC NULLS LAST,
                 additional_comments DESC NULLS LAST) = 1
)
SELECT shop_id, CAST(isodow(sale_date) AS INTEGER) AS weekday, CAST(hour(sale_date) AS INTEGER) AS hour,
       count(*) AS bills, sum(net_amount) AS net_sales,
       CAST(sum(net_amount) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_bill
FROM cur WHERE sale_date >= TIMESTAMP '2026-01-01 00:00:00' AND sale_date <= TIMESTAMP '2026-01-31 00:00:00'
GROUP BY ALL
