SELECT str_id, str_name, str_date FROM (
    SELECT DISTINCT str_id, str_name, str_date FROM stock_moves
    WHERE str_date >= TIMESTAMP '2026-01-01 00:00:00' AND str_date <= TIMESTAMP '2026-01-31 00:00:00'
) ORDER BY str_id, str_name, str_date LIMIT 10
