-- include: etf_inputs
SELECT fund_code, split_date, split_type, split_ratio, previous_total_shares, total_shares,
       unadjusted_share_change, net_subscription_shares
FROM net
WHERE split_date IS NOT NULL AND fund_code NOT IN (SELECT fund_code FROM misaligned_splits)
