WITH months AS (SELECT DISTINCT date_trunc('month', sale_date) AS month FROM bills),
states AS (
    SELECT CAST(month AS DATE) AS month, 'paid' AS state, b.* FROM months m JOIN bills b ON b.synced_at < m.month + INTERVAL 1 MONTH
    UNION ALL SELECT CAST(month AS DATE), 'due', b.* FROM months, bills b
),
cur AS (
    SELECT * FROM states
    QUALIFY row_number() OVER (PARTITION BY month, state, sale_id, shop_id, invoice_no
        ORDER BY synced_at DESC NULLS LAST, net_amount DESC NULLS LAST, sale_date DESC NULLS LAST, gross_amount DESC NULLS LAST, adjustment_comments DESC NULLS LAST, employee_id DESC NULLS LAST, cust_name DESC NULLS LAST, external_ref_id DESC NULLS LAST, external_ref_type DESC NULLS LAST, additional_comments DESC NULLS LAST) = 1
),
amounts AS (
    SELECT month, shop_id, employee_id, 0.02 * coalesce(sum(net_amount) FILTER (WHERE state = 'paid'), 0) AS paid,
           0.02 * coalesce(sum(net_amount) FILTER (WHERE state = 'due'), 0) AS due
    FROM cur WHERE date_trunc('month', sale_date) = month AND employee_id IS NOT NULL
      AND left(adjustment_comments, 6) IN (SELECT external_order_id FROM app_orders) GROUP BY ALL
)
SELECT month, shop_id, employee_id, paid, due, due - paid AS adjustment FROM amounts WHERE due <> paid
