-- include: margin_inputs
SELECT trade_date, exchange, security_code, security_name, financing_buy_amount FROM day_rows
