-- include: etf_inputs
SELECT n.fund_code, n.date AS subscription_date, n.net_subscription_shares,
       u.fund_name, u.index_code, u.index_name, u.index_order
FROM net n LEFT JOIN universe u ON u.fund_code = n.fund_code
WHERE n.net_subscription_shares > 0
