-- include: etf_inputs
SELECT fund_code, subscription_date, return_60_date, as_of_date,
       cash_dividend_per_share_60_trade_days, cash_dividend_per_share_to_date
FROM with_cash
