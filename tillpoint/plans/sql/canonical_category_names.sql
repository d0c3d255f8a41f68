WITH n AS (
    SELECT DISTINCT 'barcode' AS source, field_name AS raw_name FROM barcodes WHERE field_name IS NOT NULL
    UNION
    SELECT DISTINCT 'category', category_name FROM target_sheet WHERE kind = 'category' AND category_name IS NOT NULL
)
SELECT source, raw_name, array_to_string(list_transform(list_filter(string_split_regex(replace(replace(trim(replace(replace(upper(raw_name), 'SALES -', ''), 'SALES', '')), 'SIDE ORDERS', 'SIDE ORDER'), '-', ' '), ' +'), lambda w: w <> ''), lambda w: CASE w WHEN 'ROLLS' THEN 'ROLL' WHEN 'ORDERS' THEN 'ORDER' WHEN 'SIDES' THEN 'SIDE' ELSE w END), ' ') AS canonical FROM n
