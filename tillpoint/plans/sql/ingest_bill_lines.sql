WITH lines AS (SELECT DISTINCT * FROM bill_lines)
SELECT l.*, l.qty * l.unit_price AS line_value FROM lines l
WHERE EXISTS (SELECT 1 FROM bills b WHERE b.sale_id = l.sale_id AND b.shop_id = l.shop_id)
