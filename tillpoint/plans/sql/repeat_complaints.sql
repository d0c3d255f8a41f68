WITH cur AS (
    SELECT * FROM bills
    QUALIFY row_number() OVER (
        PARTITION BY sale_id, shop_id, invoice_no
        ORDER BY synced_at DESC NULLS LAST, net_amount DESC NULLS LAST, sale_date DESC NULLS LAST,
                 gross_amount DESC NULLS LAST, adjustment_comments DESC NULLS LAST, employee_id DESC NULLS LAST,
                 cust_name DESC NULLS LAST, external_ref_id DESC NULLS LAST, external_ref_type DESC NULLS LAST,
                 additional_comments DESC NULLS LAST) = 1
),
complaints AS (SELECT * FROM shop_incidents WHERE kind = 'complaint' AND occurred_at IS NOT NULL),
flagged AS (
    SELECT shop_id, CAST(date_trunc('month', occurred_at) AS DATE) AS month, EXISTS (
        SELECT 1 FROM complaints e WHERE e.customer_id = c.customer_id AND e.occurred_at >= c.occurred_at - INTERVAL 720 HOUR
          AND (e.occurred_at < c.occurred_at OR e.occurred_at = c.occurred_at AND e.incident_id < c.incident_id)) AS is_repeat
    FROM complaints c
),
counted AS (SELECT shop_id, month, count(*) AS complaints, count(*) FILTER (WHERE is_repeat) AS repeats FROM flagged GROUP BY ALL),
sold AS (SELECT shop_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, count(*) AS bills FROM cur GROUP BY ALL)
SELECT c.shop_id, c.month, complaints, repeats, coalesce(bills, 0) AS bills, 1000.0 * complaints / CAST(bills AS DOUBLE) AS per_1000_bills
FROM counted c LEFT JOIN sold s ON c.shop_id = s.shop_id AND c.month = s.month
