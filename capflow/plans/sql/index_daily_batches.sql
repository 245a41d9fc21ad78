-- include: etf_inputs
SELECT index_code, index_name, index_order, subscription_date, estimated_subscription_amount,
       weighted_sum_60 AS weighted_return_60_trade_days,
       weighted_sum_to_date AS weighted_return_to_date,
       completed_60_trade_days,
       weighted_sum_60 / estimated_subscription_amount AS return_60_trade_days,
       weighted_sum_to_date / estimated_subscription_amount AS return_to_date,
       weighted_sum_60 / estimated_subscription_amount > 0 AS profitable_60_trade_days,
       weighted_sum_to_date / estimated_subscription_amount > 0 AS profitable_to_date
FROM index_days
