-- include: etf_inputs
SELECT d.fund_code, u.fund_name, d.record_date, d.ex_date, d.payment_date, d.cash_dividend_per_share,
       count(DISTINCT v.subscription_date) AS credited_batches
FROM valued v JOIN dividends d
  ON d.fund_code = v.fund_code AND v.subscription_date < d.record_date AND d.payment_date <= v.as_of_date
LEFT JOIN universe u ON u.fund_code = d.fund_code
GROUP BY d.fund_code, u.fund_name, d.record_date, d.ex_date, d.payment_date, d.cash_dividend_per_share
