-- include: margin_inputs
SELECT count(*) AS security_count,
       sum(financing_buy_amount::DECIMAL(38, 6))::DOUBLE AS financing_buy_amount,
       sum(financing_buy_amount::DECIMAL(38, 6))::DOUBLE / (SELECT sum(financing_buy_amount::DECIMAL(38, 6))::DOUBLE FROM day_rows) AS amount_ratio
FROM selected
