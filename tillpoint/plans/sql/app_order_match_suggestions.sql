WITH cur AS (
    SELECT * FROM bills
    QUALIFY row_number() OVER (
        PARTITION BY sale_id, shop_id, invoice_no
        ORDER BY synced_at DESC NULLS LAST, net_amount DESC NULLS LAST, sale_date DESC NULLS LAST,
                 gross_amount DESC NULLS LAST, adjustment_comments DESC NULLS LAST, employee_id DESC NULLS LAST,
                 cust_name DESC NULLS LAST, external_ref_id DESC NULLS LAST, external_ref_type DESC NULLS LAST,
                 additional_comments DESC NULLS LAST) = 1
),
lost AS (
    SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END AS readable FROM app_orders
    WHERE external_order_id NOT IN (SELECT left(adjustment_comments, 6) FROM cur WHERE adjustment_comments IS NOT NULL)
),
free AS (
    SELECT * FROM cur WHERE adjustment_comments IS NULL OR left(adjustment_comments, 6) NOT IN (SELECT external_order_id FROM app_orders)
),
named AS (
    SELECT DISTINCT external_order_id, sale_id, shop_id, invoice_no FROM lost JOIN free ON external_ref_id = external_order_id
),
priced AS (
    SELECT DISTINCT external_order_id, sale_id, shop_id, invoice_no
    FROM (SELECT *, TRY_CAST(json_extract_string(payload, '$.outlet') AS BIGINT) AS outlet,
                 TRY_CAST(json_extract_string(payload, '$.total') AS DECIMAL(18,2)) AS total FROM lost WHERE readable) o
    JOIN free b ON o.outlet = b.shop_id AND o.total = b.net_amount AND b.sale_date BETWEEN o.created_at AND o.created_at + INTERVAL 60 MINUTE
),
pairs AS (
    SELECT external_order_id, sale_id, shop_id, invoice_no, n.r IS NOT NULL AS by_reference, p.a IS NOT NULL AS by_amount
    FROM (SELECT *, 1 AS r FROM named) n FULL JOIN (SELECT *, 1 AS a FROM priced) p USING (external_order_id, sale_id, shop_id, invoice_no)
)
SELECT *, count(*) OVER (PARTITION BY external_order_id) = 1
      AND count(*) OVER (PARTITION BY sale_id, shop_id, invoice_no) = 1 AS only_match
FROM pairs
