SELECT *, CAST(date_trunc('month', str_date) AS DATE) AS str_month FROM (SELECT DISTINCT * FROM stock_moves)
