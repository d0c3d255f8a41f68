WITH cur AS (
    SELECT * FROM bills
    QUALIFY row_number() OVER (
        PARTITION BY sale_id, shop_id, invoice_no
        ORDER BY synced_at DESC NULLS LAST, net_amount DESC NULLS LAST, sale_date DESC NULLS LAST,
                 gross_amount DESC NULLS LAST, adjustment_comments DESC NULLS LAST, employee_id DESC NULLS LAST,
                 cust_name DESC NULLS LAST, external_ref_id DESC NULLS LAST, external_ref_type DESC NULLS LAST,
                 additional_comments DESC NULLS LAST) = 1
),
sold AS (SELECT * FROM cur WHERE sale_date >= TIMESTAMP '2026-01-01' AND sale_date < TIMESTAMP '2026-02-01'),
costs AS (
    SELECT product_item_id, arg_max(cost_price, (str_date, str_item_id)) AS cost FROM stock_moves
    WHERE cost_price IS NOT NULL AND str_date < TIMESTAMP '2026-02-01' GROUP BY ALL
),
goods AS (
    SELECT l.shop_id, sum(qty * cost) AS cost, count(*) FILTER (WHERE cost IS NULL) AS uncosted
    FROM (SELECT DISTINCT * FROM bill_lines) l SEMI JOIN sold s ON s.sale_id = l.sale_id AND s.shop_id = l.shop_id
    LEFT JOIN costs c ON c.product_item_id = l.product_item_id GROUP BY ALL
),
waste AS (
    SELECT shop_id, sum(qty * cost) AS cost FROM shop_incidents LEFT JOIN costs USING (product_item_id)
    WHERE kind = 'wastage' AND shop_id IS NOT NULL AND occurred_at >= TIMESTAMP '2026-01-01' AND occurred_at < TIMESTAMP '2026-02-01'
    GROUP BY ALL
),
net AS (SELECT shop_id, sum(net_amount) AS net FROM sold GROUP BY ALL),
shops AS (SELECT shop_id FROM net UNION SELECT shop_id FROM waste)
SELECT shop_id, coalesce(net, 0) AS net_sales, coalesce(g.cost, 0) AS goods_cost, coalesce(w.cost, 0) AS waste_cost,
       coalesce(net, 0) - coalesce(g.cost, 0) - coalesce(w.cost, 0) AS gross_profit, coalesce(uncosted, 0) AS uncosted_lines
FROM shops LEFT JOIN net USING (shop_id) LEFT JOIN goods g USING (shop_id) LEFT JOIN waste w USING (shop_id)
