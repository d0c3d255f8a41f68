SELECT target_id, shop_id, category_id, category_name, monthly_target FROM target_sheet
WHERE kind = 'category' AND category_id IS DISTINCT FROM 12
