WITH cur AS (
    SELECT * FROM bills
    QUALIFY row_number() OVER (
        PARTITION BY sale_id, shop_id, invoice_no
        ORDER BY synced_at DESC NULLS LAST, net_amount DESC NULLS LAST, sale_date DESC NULLS LAST,
                 gross_amount DESC NULLS LAST, adjustment_comments DESC NULLS LAST, employee_id DESC NULLS LAST,
                 cust_name DESC NULLS LAST, external_ref_id DESC NULLS LAST, external_ref_type DESC NULLS LAST,
                 additional_comments DESC NULLS LAST) = 1
),
mb AS (SELECT * FROM cur WHERE sale_date >= TIMESTAMP '2026-01-01 00:00:00' AND sale_date < TIMESTAMP '2026-02-01 00:00:00'),
ids AS (SELECT DISTINCT external_order_id FROM app_orders),
agg AS (
    SELECT shop_id, count(*) AS bills, sum(net_amount) AS net_sales,
           sum(net_amount) FILTER (WHERE external_ref_type = 'QR Order') AS qr_sales,
           count(*) FILTER (WHERE substring(adjustment_comments, 1, 6) IN (SELECT external_order_id FROM ids)) AS matched_bills,
           count(*) FILTER (WHERE (lower(additional_comments) LIKE '%cancel%' OR lower(additional_comments) LIKE '%void%')) AS voided_bills
    FROM mb GROUP BY shop_id
),
j AS (
    SELECT o.shop_id, coalesce(agg.bills, 0) AS bills, coalesce(agg.net_sales, 0) AS net_sales,
           coalesce(bs.monthly_target, 0) AS monthly_target, coalesce(agg.qr_sales, 0) AS qr_sales,
           coalesce(agg.matched_bills, 0) AS matched_bills, coalesce(agg.voided_bills, 0) AS voided_bills
    FROM outlets o LEFT JOIN agg ON o.shop_id = agg.shop_id LEFT JOIN branch_setup bs ON o.shop_id = bs.shop_id
)
SELECT shop_id, bills, net_sales, monthly_target, CASE WHEN CAST(monthly_target AS DOUBLE) > 0 THEN CAST(net_sales AS DOUBLE) / CAST(monthly_target AS DOUBLE) * 100 ELSE 0 END AS achieved_pct,
       qr_sales, CASE WHEN CAST(net_sales AS DOUBLE) > 0 THEN CAST(qr_sales AS DOUBLE) / CAST(net_sales AS DOUBLE) * 100 ELSE 0 END AS qr_pct, matched_bills, voided_bills
FROM j
