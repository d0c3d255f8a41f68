SELECT shop_employee_id, field_name FROM staff WHERE shop_id = 2
