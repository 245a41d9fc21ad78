-- include: margin_inputs
SELECT trade_date, exchange, security_code, financing_buy_amount, entry_price FROM entries
