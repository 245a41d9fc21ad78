-- include: margin_inputs
SELECT trade_date, exchange, security_code, close, close_unadjusted, volume, amount FROM prices
