WITH items AS (
    SELECT DISTINCT l.sale_id, l.shop_id, m.product_id FROM bill_lines l JOIN product_map m USING (product_item_id)
    SEMI JOIN bills b ON b.sale_id = l.sale_id AND b.shop_id = l.shop_id WHERE l.qty > 0
),
single AS (SELECT product_id, count(*) AS n FROM items GROUP BY ALL),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n
    FROM items a JOIN items b ON a.sale_id = b.sale_id AND a.shop_id = b.shop_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, p.n AS baskets_both, a.n AS baskets_a, b.n AS baskets_b,
       CAST(p.n AS DOUBLE) * (SELECT count(DISTINCT (sale_id, shop_id)) FROM items) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs p JOIN single a ON a.product_id = product_a JOIN single b ON b.product_id = product_b
