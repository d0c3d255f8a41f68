WITH cur AS (
    SELECT * FROM bills
    QUALIFY row_number() OVER (
        PARTITION BY sale_id, shop_id, invoice_no
        ORDER BY synced_at DESC NULLS LAST, net_amount DESC NULLS LAST, sale_date DESC NULLS LAST,
                 gross_amount DESC NULLS LAST, adjustment_comments DESC NULLS LAST, employee_id DESC NULLS LAST,
                 cust_name DESC NULLS LAST, external_ref_id DESC NULLS LAST, external_ref_type DESC NULLS LAST,
                 additional_comments DESC NULLS LAST) = 1
),
shifts AS (SELECT employee_id, time_in, time_out FROM attendance WHERE employee_id IS NOT NULL AND time_out > time_in),
-- an interval of the union starts where no other shift of the employee covers the time just before
starts AS (
    SELECT DISTINCT employee_id, time_in AS t FROM shifts a
    WHERE NOT EXISTS (SELECT 1 FROM shifts b WHERE b.employee_id = a.employee_id AND b.time_in < a.time_in AND b.time_out >= a.time_in)
),
ends AS (
    SELECT DISTINCT employee_id, time_out AS t FROM shifts a
    WHERE NOT EXISTS (SELECT 1 FROM shifts b WHERE b.employee_id = a.employee_id AND b.time_in <= a.time_out AND b.time_out > a.time_out)
),
covered AS (
    SELECT s.employee_id, s.t AS a, min(e.t) AS b FROM starts s JOIN ends e ON s.employee_id = e.employee_id AND e.t > s.t GROUP BY ALL
),
worked AS (
    SELECT employee_id, CAST(m AS DATE) AS month,
           sum(epoch_us(least(b, m + INTERVAL 1 MONTH)) - epoch_us(greatest(a, m))) / 3600000000.0 AS hours
    FROM (SELECT *, unnest(generate_series(date_trunc('month', a), b, INTERVAL 1 MONTH)) AS m FROM covered)
    GROUP BY ALL HAVING hours > 0
),
sold AS (
    SELECT employee_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, count(*) AS bills, coalesce(sum(net_amount), 0) AS net_sales
    FROM cur WHERE employee_id IS NOT NULL GROUP BY ALL
)
SELECT employee_id, month, CAST(coalesce(hours, 0) AS DOUBLE) AS hours, coalesce(bills, 0) AS bills, coalesce(net_sales, 0) AS net_sales,
       CAST(coalesce(net_sales, 0) AS DOUBLE) / nullif(hours, 0) AS sales_per_hour
FROM worked FULL JOIN sold USING (employee_id, month)
