-- include: margin_inputs
SELECT entry_date, exchange, security_code, evaluation_date, financing_buy_amount, entry_price, close, "return", profitable
FROM marked
