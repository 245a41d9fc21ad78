-- include: etf_inputs
SELECT fund_code, record_date, ex_date, cash_dividend_per_share, payment_date FROM dividends
