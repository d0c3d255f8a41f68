WITH r AS (
    SELECT * FROM bills WHERE synced_at <= date_trunc('hour', sale_date) + INTERVAL 1 HOUR + INTERVAL 48 HOUR
),
cur AS (
    SELECT * FROM r
    QUALIFY row_number() OVER (
        PARTITION BY sale_id, shop_id, invoice_no
        ORDER BY synced_at DESC NULLS LAST, net_amount DESC NULLS LAST, sale_date DESC NULLS LAST,
                 gross_amount DESC NULLS LAST, adjustment_comments DESC NULLS LAST, employee_id DESC NULLS LAST,
                 cust_name DESC NULLS LAST, external_ref_id DESC NULLS LAST, external_ref_type DESC NULLS LAST,
                 additional_comments DESC NULLS LAST) = 1
)
SELECT shop_id, date_trunc('hour', sale_date) AS hour_start, count(*) AS bill_count, coalesce(sum(net_amount), 0) AS net_total
FROM cur GROUP BY ALL
