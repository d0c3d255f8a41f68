WITH readable AS (
    SELECT * FROM app_orders WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' AND json_type(payload, '$.items') = 'ARRAY' END
),
items AS (
    SELECT id, external_order_id, created_at, unnest(json_extract(payload, '$.items[*]')) AS item,
           generate_subscripts(json_extract(payload, '$.items[*]'), 1) AS line_no FROM readable
)
SELECT id, CAST(line_no AS INTEGER) AS line_no, external_order_id, created_at,
       CASE WHEN json_type(item, '$.sku') = 'VARCHAR' THEN json_extract_string(item, '$.sku') END AS sku,
       CASE WHEN json_type(item, '$.qty') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(item, '$.qty') AS BIGINT) END AS qty
FROM items WHERE json_type(item) = 'OBJECT'
