-- include: etf_inputs
SELECT fund_code, subscription_date, index_code, index_name, index_order, fund_name, net_subscription_shares,
       entry_unit_nav, as_of_date, as_of_unit_nav, return_60_date, return_60_unit_nav, completed_60_trade_days,
       estimated_subscription_amount, cash_dividend_per_share_60_trade_days, cash_dividend_per_share_to_date,
       return_60_trade_days, return_to_date, profitable_60_trade_days, profitable_to_date,
       profitable_amount_60_trade_days, profitable_amount_to_date, weighted_return_60_trade_days, weighted_return_to_date
FROM valued
