WITH cur AS (
    SELECT * FROM bills
    QUALIFY row_number() OVER (
        PARTITION BY sale_id, shop_id, invoice_no
        ORDER BY synced_at DESC NULLS LAST, net_amount DESC NULLS LAST, sale_date DESC NULLS LAST,
                 gross_amount DESC NULLS LAST, adjustment_comments DESC NULLS LAST, employee_id DESC NULLS LAST,
                 cust_name DESC NULLS LAST, external_ref_id DESC NULLS LAST, external_ref_type DESC NULLS LAST,
                 additional_comments DESC NULLS LAST) = 1
),
period AS (
    SELECT CAST(unnest(generate_series(CAST(min(sale_date) AS DATE), CAST(max(sale_date) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day FROM cur
),
missing AS (
    SELECT shop_id, day FROM (SELECT DISTINCT shop_id FROM branch_setup WHERE is_active), period
    EXCEPT SELECT shop_id, CAST(sale_date AS DATE) FROM cur
),
stretches AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY shop_id ORDER BY day) AS INTEGER) AS stretch FROM missing)
SELECT shop_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days FROM stretches GROUP BY shop_id, stretch
