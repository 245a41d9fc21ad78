-- include: etf_inputs
SELECT fund_code, date, total_shares, previous_total_shares, split_ratio, unadjusted_share_change, net_subscription_shares
FROM net
