-- include: etf_inputs
SELECT fund_code, trade_date, unit_nav, daily_return_pct FROM navs
