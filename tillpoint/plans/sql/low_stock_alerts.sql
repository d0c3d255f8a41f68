SELECT ss.shop_inventory_id, ss.shop_id, ss.product_item_id, pd.item_name, ss.quantity, ss.closing_inv
FROM shop_stock ss JOIN product_defs pd ON pd.product_id = ss.product_item_id
WHERE ss.quantity <= ss.closing_inv
