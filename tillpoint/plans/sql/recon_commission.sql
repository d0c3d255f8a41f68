WITH cur AS (
    SELECT * FROM bills
    QUALIFY row_number() OVER (
        PARTITION BY sale_id, shop_id, invoice_no
        ORDER BY synced_at DESC NULLS LAST, net_amount DESC NULLS LAST, sale_date DESC NULLS LAST,
                 gross_amount DESC NULLS LAST, adjustment_comments DESC NULLS LAST, employee_id DESC NULLS LAST,
                 cust_name DESC NULLS LAST, external_ref_id DESC NULLS LAST, external_ref_type DESC NULLS LAST,
                 additional_comments DESC NULLS LAST) = 1
),
rb AS (SELECT * FROM cur WHERE sale_date >= TIMESTAMP '2026-01-10 00:00:00' AND sale_date <= TIMESTAMP '2026-01-11 00:00:00'),
master AS (
    SELECT rb.sale_id, rb.shop_id, rb.invoice_no, rb.sale_date, rb.cust_name, rb.adjustment_comments,
           substring(rb.adjustment_comments, 1, 6) AS first_6_chars, a.id AS app_order_id, a.external_order_id,
           CASE WHEN a.id IS NOT NULL THEN 'Match' ELSE 'Unmatch' END AS match_status,
           o.shop_name, o.shop_code, o.address AS shop_address, rb.employee_id, s.field_name AS employee_name,
           s.employee_type_id, rb.net_amount, rb.gross_amount, s.shop_employee_id
    FROM rb LEFT JOIN app_orders a ON a.external_order_id = substring(rb.adjustment_comments, 1, 6)
            LEFT JOIN outlets o ON rb.shop_id = o.shop_id
            LEFT JOIN staff s ON rb.employee_id = s.shop_employee_id
)
SELECT shop_id, shop_name AS branch_name, shop_code AS branch_code, shop_employee_id AS employee_id,
       employee_name, employee_type_id,
       count(*) FILTER (WHERE match_status = 'Match') AS matched_count,
       coalesce(sum(net_amount) FILTER (WHERE match_status = 'Match'), 0) AS matched_amount,
       coalesce(sum(net_amount) FILTER (WHERE match_status = 'Match'), 0) * 0.02 AS matched_commission,
       count(*) FILTER (WHERE match_status = 'Unmatch') AS unmatched_count,
       coalesce(sum(net_amount) FILTER (WHERE match_status = 'Unmatch'), 0) AS unmatched_amount,
       count(*) AS total_count, coalesce(sum(net_amount), 0) AS total_amount
FROM master WHERE employee_id IS NOT NULL
GROUP BY shop_id, shop_name, shop_code, shop_employee_id, employee_name, employee_type_id
