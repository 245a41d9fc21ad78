-- include: etf_inputs
SELECT fund_code, exchange, fund_name, date, total_shares FROM shares
WHERE fund_code IN (SELECT fund_code FROM universe)
