-- include: etf_inputs
SELECT fund_code, date AS subscription_date, net_subscription_shares FROM net WHERE net_subscription_shares > 0
