-- include: margin_inputs
SELECT (SELECT day FROM first_day) AS base_date, -1 AS security_type_order, 'total' AS security_type, '总体' AS security_type_name,
       count(*) AS security_count, sum(financing_buy_amount::DECIMAL(38, 6))::DOUBLE AS financing_buy_amount, 1.0::DOUBLE AS sample_amount_ratio
FROM sample
UNION ALL
SELECT (SELECT day FROM first_day), security_type_order, security_type, security_type_name, count(*),
       sum(financing_buy_amount::DECIMAL(38, 6))::DOUBLE,
       sum(financing_buy_amount::DECIMAL(38, 6))::DOUBLE / (SELECT sum(financing_buy_amount::DECIMAL(38, 6))::DOUBLE FROM sample)
FROM sample GROUP BY security_type_order, security_type, security_type_name
