WITH cur AS (
    SELECT * FROM bills
    QUALIFY row_number() OVER (
        PARTITION BY sale_id, shop_id, invoice_no
        ORDER BY synced_at DESC NULLS LAST, net_amount DESC NULLS LAST, sale_date DESC NULLS LAST,
                 gross_amount DESC NULLS LAST, adjustment_comments DESC NULLS LAST, employee_id DESC NULLS LAST,
                 cust_name DESC NULLS LAST, external_ref_id DESC NULLS LAST, external_ref_type DESC NULLS LAST,
                 additional_comments DESC NULLS LAST) = 1
),
db AS (SELECT * FROM cur WHERE sale_date >= TIMESTAMP '2025-12-01 00:00:00' AND sale_date <= TIMESTAMP '2025-12-18 00:00:00')
SELECT bs.shop_id, bs.branch_name, coalesce(sum(db.net_amount), 0) AS total_sales
FROM branch_setup bs LEFT JOIN db ON db.shop_id = bs.shop_id
WHERE bs.is_active
GROUP BY bs.shop_id, bs.branch_name
