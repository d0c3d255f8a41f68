WITH latest AS (
    SELECT * FROM shop_stock QUALIFY row_number() OVER (PARTITION BY shop_id, product_item_id ORDER BY shop_inventory_id DESC) = 1
),
gives AS (
    SELECT product_item_id, shop_id, quantity - closing_inv AS n, sum(n) OVER (PARTITION BY product_item_id ORDER BY n DESC, shop_id) AS upto
    FROM latest WHERE quantity > closing_inv
),
takes AS (
    SELECT product_item_id, shop_id, closing_inv - quantity AS n, sum(n) OVER (PARTITION BY product_item_id ORDER BY n DESC, shop_id) AS upto
    FROM latest WHERE quantity < closing_inv
)
SELECT product_item_id, g.shop_id AS from_shop_id, t.shop_id AS to_shop_id,
       least(g.upto, t.upto) - greatest(g.upto - g.n, t.upto - t.n) AS quantity
FROM gives g JOIN takes t USING (product_item_id) WHERE least(g.upto, t.upto) > greatest(g.upto - g.n, t.upto - t.n)
