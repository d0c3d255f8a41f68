WITH cur AS (
    SELECT * FROM bills
    QUALIFY row_number() OVER (
        PARTITION BY sale_id, shop_id, invoice_no
        ORDER BY synced_at DESC NULLS LAST, net_amount DESC NULLS LAST, sale_date DESC NULLS LAST,
                 gross_amount DESC NULLS LAST, adjustment_comments DESC NULLS LAST, employee_id DESC NULLS LAST,
                 cust_name DESC NULLS LAST, external_ref_id DESC NULLS LAST, external_ref_type DESC NULLS LAST,
                 additional_comments DESC NULLS LAST) = 1
),
read_orders AS (
    SELECT external_order_id, id, created_at, CAST(json_extract_string(payload, '$.total') AS DECIMAL(18,2)) AS total
    FROM app_orders WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT'
        AND json_type(payload, '$.total') IN ('DOUBLE', 'UBIGINT', 'BIGINT') END
),
latest AS (SELECT external_order_id, arg_max((id, total), (created_at, id)) AS o FROM read_orders GROUP BY ALL),
billed AS (
    SELECT left(adjustment_comments, 6) AS external_order_id, count(*) AS bills, coalesce(sum(net_amount), 0) AS net FROM cur GROUP BY ALL
)
SELECT external_order_id, o[1] AS id, o[2] AS app_total, bills, net AS billed_net, net - o[2] AS gap
FROM latest JOIN billed USING (external_order_id) WHERE net <> o[2]
