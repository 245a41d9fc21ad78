-- include: margin_inputs
SELECT trade_date, exchange, security_code, security_name, financing_buy_amount, rank,
       running::DOUBLE AS cumulative_amount, running::DOUBLE / day_total::DOUBLE AS cumulative_ratio
FROM ranked
