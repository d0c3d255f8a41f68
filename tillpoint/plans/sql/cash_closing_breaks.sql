SELECT c.closing_id, c.shop_id, c.tr_type, c.closing_date, p.closing_id AS previous_closing_id,
       c.last_closing_amount - p.closing_amount AS amount_gap, c.last_closing_date <> p.closing_date AS date_differs
FROM cash_closing c JOIN cash_closing p ON p.closing_id = (
    SELECT arg_max(b.closing_id, (b.closing_date, b.closing_id)) FROM cash_closing b
    WHERE b.shop_id = c.shop_id AND b.tr_type = c.tr_type AND (b.closing_date, b.closing_id) < (c.closing_date, c.closing_id)
)
WHERE c.last_closing_amount <> p.closing_amount OR c.last_closing_date <> p.closing_date
