-- include: etf_inputs
SELECT n.fund_code, n.date AS subscription_date, n.net_subscription_shares,
       t.unit_nav AS entry_unit_nav, t.nav_position AS entry_nav_position
FROM net n LEFT JOIN timeline t ON t.fund_code = n.fund_code AND t.trade_date = n.date
WHERE n.net_subscription_shares > 0
