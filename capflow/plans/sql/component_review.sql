-- include: etf_inputs
SELECT index_code, index_name, index_order, count(*) AS fund_count,
       string_agg(fund_name, '、' ORDER BY fund_code) AS fund_names
FROM universe GROUP BY index_code, index_name, index_order
