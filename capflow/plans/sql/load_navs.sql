-- include: etf_inputs
SELECT fund_code, trade_date AS date, unit_nav, daily_return_pct FROM navs
WHERE fund_code IN (SELECT fund_code FROM universe)
