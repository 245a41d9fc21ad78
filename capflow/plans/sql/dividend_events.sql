-- include: etf_inputs
SELECT v.fund_code, v.subscription_date, v.as_of_date, d.record_date, d.ex_date, d.payment_date, d.cash_dividend_per_share
FROM valued v JOIN dividends d
  ON d.fund_code = v.fund_code AND v.subscription_date < d.record_date AND d.payment_date <= v.as_of_date
