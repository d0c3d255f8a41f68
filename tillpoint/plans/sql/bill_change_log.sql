WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY sale_id, shop_id, invoice_no
        ORDER BY synced_at NULLS FIRST, net_amount NULLS FIRST, sale_date NULLS FIRST, gross_amount NULLS FIRST, adjustment_comments NULLS FIRST, employee_id NULLS FIRST, cust_name NULLS FIRST, external_ref_id NULLS FIRST, external_ref_type NULLS FIRST, additional_comments NULLS FIRST) AS version
    FROM (SELECT DISTINCT * FROM bills)
)
SELECT v.sale_id, v.shop_id, v.invoice_no, CAST(v.version AS INTEGER) AS version, v.synced_at, concat_ws(',',
        CASE WHEN v.sale_date IS DISTINCT FROM p.sale_date THEN 'sale_date' END,
        CASE WHEN v.gross_amount IS DISTINCT FROM p.gross_amount THEN 'gross_amount' END,
        CASE WHEN v.net_amount IS DISTINCT FROM p.net_amount THEN 'net_amount' END,
        CASE WHEN v.adjustment_comments IS DISTINCT FROM p.adjustment_comments THEN 'adjustment_comments' END,
        CASE WHEN v.employee_id IS DISTINCT FROM p.employee_id THEN 'employee_id' END,
        CASE WHEN v.cust_name IS DISTINCT FROM p.cust_name THEN 'cust_name' END,
        CASE WHEN v.external_ref_id IS DISTINCT FROM p.external_ref_id THEN 'external_ref_id' END,
        CASE WHEN v.external_ref_type IS DISTINCT FROM p.external_ref_type THEN 'external_ref_type' END,
        CASE WHEN v.additional_comments IS DISTINCT FROM p.additional_comments THEN 'additional_comments' END
    ) AS changed_columns, coalesce(v.net_amount, 0) - coalesce(p.net_amount, 0) AS net_change
FROM versions v JOIN versions p ON p.sale_id = v.sale_id AND p.shop_id = v.shop_id AND p.invoice_no = v.invoice_no AND p.version = v.version - 1
