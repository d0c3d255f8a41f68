SELECT target_id, shop_id, employee_id, monthly_target, is_active FROM target_sheet
WHERE kind = 'employee' AND employee_id IS NOT NULL
  AND (shop_id IS NULL OR employee_id IN (SELECT shop_employee_id FROM staff WHERE shop_employee_id IS NOT NULL))
