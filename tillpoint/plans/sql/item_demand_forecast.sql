WITH known AS (
    SELECT sale_id, shop_id, max(sale_date) AS sold_at FROM bills
    WHERE synced_at < TIMESTAMP '2026-06-22 00:00:00' GROUP BY ALL
),
sold AS (
    SELECT shop_id, product_id, isodow(sold_at) AS weekday, CAST(qty AS DOUBLE) AS qty
    FROM (SELECT DISTINCT * FROM bill_lines) JOIN known USING (sale_id, shop_id)
    JOIN (SELECT DISTINCT product_item_id, product_id FROM product_map) USING (product_item_id)
    WHERE sold_at >= TIMESTAMP '2026-03-30 00:00:00' AND sold_at < TIMESTAMP '2026-06-22 00:00:00'
),
everything AS (SELECT greatest(sum(qty), 0) AS everything FROM sold),
pair AS (SELECT shop_id, product_id, greatest(coalesce(sum(qty), 0), 0) AS own FROM sold GROUP BY ALL),
shop AS (SELECT shop_id, greatest(sum(qty), 0) AS shop FROM sold GROUP BY ALL),
product AS (SELECT product_id, greatest(sum(qty), 0) AS product FROM sold GROUP BY ALL),
chain_weekday AS (SELECT weekday, greatest(sum(qty), 0) AS chain_weekday FROM sold GROUP BY ALL),
shop_weekday AS (SELECT shop_id, weekday, greatest(sum(qty), 0) AS shop_weekday FROM sold GROUP BY ALL),
ahead AS (SELECT DATE '2026-06-22' + CAST(n AS INTEGER) AS day, n + 1 AS weekday FROM range(7) AS r(n)),
terms AS (
    SELECT shop_id, product_id, day, own, shop * product / everything AS expected,
           (coalesce(shop_weekday, 0) + 1000 * coalesce(chain_weekday, 0) / everything) / (shop + 1000) AS share
    FROM pair JOIN shop USING (shop_id) JOIN product USING (product_id) CROSS JOIN everything CROSS JOIN ahead
    LEFT JOIN chain_weekday USING (weekday) LEFT JOIN shop_weekday USING (shop_id, weekday)
)
SELECT shop_id, product_id, day, expected * (own + 100) / (expected + 100) * share * 7 / 84 AS quantity FROM terms
