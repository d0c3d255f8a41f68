SELECT DISTINCT category_id, category_name FROM target_sheet
WHERE kind = 'category' AND is_active AND category_id IS NOT NULL
