WITH r AS (SELECT product_item_id, count(*) AS list_rows FROM barcodes GROUP BY 1 HAVING count(*) > 1),
d AS (SELECT product_item_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM barcodes) GROUP BY 1)
SELECT r.product_item_id, r.list_rows,
       (SELECT count(DISTINCT product_code) FROM barcodes x WHERE x.product_item_id = r.product_item_id) AS codes,
       (SELECT count(DISTINCT field_name) FROM barcodes x WHERE x.product_item_id = r.product_item_id) AS groups,
       r.list_rows - d.distinct_rows AS exact_repeats
FROM r JOIN d ON r.product_item_id = d.product_item_id
