WITH cur AS (
    SELECT * FROM bills
    QUALIFY row_number() OVER (
        PARTITION BY sale_id, shop_id, invoice_no
        ORDER BY synced_at DESC NULLS LAST, net_amount DESC NULLS LAST, sale_date DESC NULLS LAST,
                 gross_amount DESC NULLS LAST, adjustment_comments DESC NULLS LAST, employee_id DESC NULLS LAST,
                 cust_name DESC NULLS LAST, external_ref_id DESC NULLS LAST, external_ref_type DESC NULLS LAST,
                 additional_comments DESC NULLS LAST) = 1
),
db AS (SELECT * FROM cur WHERE sale_date >= TIMESTAMP '2025-12-01 00:00:00' AND sale_date <= TIMESTAMP '2025-12-18 00:00:00'),
st AS (SELECT shop_id, sum(net_amount) AS total FROM db GROUP BY shop_id),
c AS (
    SELECT coalesce(t.category_name, '0') AS category_name, sum(coalesce(st.total, 0)) AS total_sales
    FROM target_sheet t LEFT JOIN st ON t.shop_id = st.shop_id
    WHERE t.kind = 'category'
    GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, category_name) AS INTEGER) AS rank, category_name, total_sales
FROM c ORDER BY total_sales DESC, category_name LIMIT 10
