WITH ok AS (
    SELECT * FROM bills WHERE sale_id IS NOT NULL AND shop_id IS NOT NULL AND invoice_no IS NOT NULL AND sale_date IS NOT NULL
),
cur AS (
    SELECT * FROM ok
    QUALIFY row_number() OVER (
        PARTITION BY sale_id, shop_id, invoice_no
        ORDER BY synced_at DESC NULLS LAST, net_amount DESC NULLS LAST, sale_date DESC NULLS LAST,
                 gross_amount DESC NULLS LAST, adjustment_comments DESC NULLS LAST, employee_id DESC NULLS LAST,
                 cust_name DESC NULLS LAST, external_ref_id DESC NULLS LAST, external_ref_type DESC NULLS LAST,
                 additional_comments DESC NULLS LAST) = 1
)
SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month FROM cur
