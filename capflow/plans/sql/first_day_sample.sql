-- include: margin_inputs
SELECT trade_date, exchange, security_code, security_name, financing_buy_amount, rank, cumulative_amount,
       cumulative_ratio, security_type, security_type_name, security_type_order, type_rank
FROM sample
