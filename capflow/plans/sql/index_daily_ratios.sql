-- include: etf_inputs
SELECT index_code, index_name, index_order, subscription_date,
       estimated_subscription_amount AS subscription_amount,
       profitable_amount_60_trade_days, profitable_amount_to_date,
       sum(estimated_subscription_amount) OVER (PARTITION BY index_code) AS full_period_subscription_amount,
       profitable_amount_60_trade_days / sum(estimated_subscription_amount) OVER (PARTITION BY index_code) AS profitable_capital_ratio_60_trade_days,
       profitable_amount_to_date / sum(estimated_subscription_amount) OVER (PARTITION BY index_code) AS profitable_capital_ratio_to_date
FROM index_days
