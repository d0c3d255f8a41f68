WITH actual AS (SELECT column_name FROM (DESCRIBE bills)),
expected AS (SELECT unnest(['sale_id', 'shop_id', 'invoice_no', 'sale_date', 'gross_amount', 'net_amount', 'employee_id', 'cust_name', 'loyalty_card_no']) AS column_name)
SELECT 'bills' AS table_name, column_name, 'missing' AS status FROM expected WHERE column_name NOT IN (SELECT column_name FROM actual)
UNION ALL
SELECT 'bills', column_name, 'extra' FROM actual WHERE column_name NOT IN (SELECT column_name FROM expected)
