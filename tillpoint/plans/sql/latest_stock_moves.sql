WITH m AS (SELECT DISTINCT * FROM stock_moves),
top AS (SELECT * FROM m ORDER BY str_date DESC, str_id DESC, str_item_id LIMIT 50)
SELECT CAST(row_number() OVER (ORDER BY str_date DESC, str_id DESC, str_item_id) AS INTEGER) AS rank,
       top.str_item_id, top.str_id, top.str_name, top.str_date, top.product_item_id, pd.item_name AS product_name,
       top.str_quantity AS requested_qty, top.dispatch_quantity AS sent_qty, top.receive_quantity AS received_qty,
       top.dispatch_shop_id AS from_shop, top.receive_shop_id AS to_shop, top.product_price, top.cost_price
FROM top LEFT JOIN product_defs pd ON pd.product_id = top.product_item_id
