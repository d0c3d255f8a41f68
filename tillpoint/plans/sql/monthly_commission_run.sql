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
m AS (
    SELECT *, coalesce(substring(adjustment_comments, 1, 6) IN (SELECT external_order_id FROM ids), false) AS matched
    FROM mb WHERE employee_id IS NOT NULL
)
SELECT '2026-01' AS month, shop_id, employee_id, count(*) FILTER (WHERE matched) AS matched_bills,
       coalesce(sum(net_amount) FILTER (WHERE matched), 0) AS matched_amount,
       coalesce(sum(net_amount) FILTER (WHERE matched), 0) * 0.02 AS commission
FROM m GROUP BY shop_id, employee_id
