WITH m AS (SELECT DISTINCT * FROM stock_moves),
costs AS (
    SELECT product_item_id, cost_price AS unit_cost FROM m
    WHERE cost_price IS NOT NULL AND product_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_item_id ORDER BY str_date DESC, str_id DESC, str_item_id DESC) = 1
)
SELECT s.shop_id, count(*) AS stock_rows, sum(s.quantity) AS total_quantity,
       count(*) FILTER (WHERE s.quantity IS NOT NULL AND c.unit_cost IS NOT NULL) AS valued_rows,
       coalesce(sum(s.quantity * c.unit_cost), 0) AS stock_value,
       count(*) FILTER (WHERE s.quantity IS NULL OR c.unit_cost IS NULL) AS unvalued_rows
FROM shop_stock s LEFT JOIN costs c ON s.product_item_id = c.product_item_id
GROUP BY s.shop_id
