WITH cur AS (
    SELECT * FROM bills
    QUALIFY row_number() OVER (
        PARTITION BY sale_id, shop_id, invoice_no
        ORDER BY synced_at DESC NULLS LAST, net_amount DESC NULLS LAST, sale_date DESC NULLS LAST,
                 gross_amount DESC NULLS LAST, adjustment_comments DESC NULLS LAST, employee_id DESC NULLS LAST,
                 cust_name DESC NULLS LAST, external_ref_id DESC NULLS LAST, external_ref_type DESC NULLS LAST,
                 additional_comments DESC NULLS LAST) = 1
),
refs AS (SELECT substring(adjustment_comments, 1, 6) AS ref FROM cur WHERE adjustment_comments IS NOT NULL),
rep AS (SELECT external_order_id, count(*) AS order_rows FROM app_orders GROUP BY 1 HAVING count(*) > 1)
SELECT rep.external_order_id, rep.order_rows,
       (SELECT count(*) FROM refs WHERE refs.ref = rep.external_order_id) AS referencing_bills,
       (SELECT count(*) FROM refs WHERE refs.ref = rep.external_order_id) * (rep.order_rows - 1) AS extra_match_rows
FROM rep
