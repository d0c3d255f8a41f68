WITH m AS (SELECT DISTINCT * FROM stock_moves)
SELECT dispatch_shop_id, receive_shop_id, count(*) AS lines,
       sum(dispatch_quantity - receive_quantity) AS shortfall_qty,
       coalesce(sum((dispatch_quantity - receive_quantity) * cost_price), 0) AS shortfall_value
FROM m
WHERE dispatch_quantity IS NOT NULL AND receive_quantity IS NOT NULL AND dispatch_quantity <> receive_quantity
GROUP BY ALL
