-- include: etf_inputs
SELECT fund_code, split_date, split_type, split_ratio FROM splits
