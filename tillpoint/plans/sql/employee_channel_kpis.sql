WITH cur AS (
    SELECT * FROM bills
    QUALIFY row_number() OVER (
        PARTITION BY sale_id, shop_id, invoice_no
        ORDER BY synced_at DESC NULLS LAST, net_amount DESC NULLS LAST, sale_date DESC NULLS LAST,
                 gross_amount DESC NULLS LAST, adjustment_comments DESC NULLS LAST, employee_id DESC NULLS LAST,
                 cust_name DESC NULLS LAST, external_ref_id DESC NULLS LAST, external_ref_type DESC NULLS LAST,
                 additional_comments DESC NULLS LAST) = 1
),
sb AS (
    SELECT *, coalesce(external_ref_type = 'QR Order', false) AS qr FROM cur
    WHERE sale_date >= TIMESTAMP '2026-01-01 00:00:00' AND sale_date <= TIMESTAMP '2026-01-31 00:00:00' AND shop_id IN (2, 3, 4, 6, 8, 10, 14)
),
split AS (
    SELECT coalesce(s.shop_employee_id, 0) AS employee_id, coalesce(s.field_name, 'Online/Unassigned') AS employee_name,
           count(DISTINCT sb.sale_id) AS total_transactions,
           coalesce(sum(sb.net_amount), 0) AS total_sales,
           coalesce(sum(CASE WHEN qr THEN sb.net_amount END), 0) AS qr_sales,
           coalesce(sum(CASE WHEN NOT qr THEN sb.net_amount END), 0) AS normal_sales,
           count(*) FILTER (WHERE qr) AS qr_transactions,
           count(*) FILTER (WHERE NOT qr) AS normal_transactions
    FROM sb LEFT JOIN staff s ON sb.employee_id = s.shop_employee_id
    GROUP BY ALL
)
SELECT coalesce(sum(CAST(trunc(total_sales) AS BIGINT)), 0) AS total_sales,
       coalesce(sum(CAST(trunc(qr_sales) AS BIGINT)), 0) AS total_qr_sales,
       coalesce(sum(CAST(trunc(normal_sales) AS BIGINT)), 0) AS total_normal_sales
FROM split WHERE employee_id <> 0
