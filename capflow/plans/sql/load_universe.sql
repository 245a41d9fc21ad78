-- include: etf_inputs
SELECT index_code, index_name, index_order, fund_code, fund_name, tracking_target FROM universe
