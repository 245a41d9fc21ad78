-- include: etf_inputs
SELECT fund_code, subscription_date, entry_unit_nav, return_60_date, return_60_unit_nav, completed_60_trade_days
FROM horizon
