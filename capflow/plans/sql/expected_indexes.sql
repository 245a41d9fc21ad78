-- include: etf_inputs
, expected(index_code, index_name, index_order) AS (
    VALUES ('000016', '上证50', 1), ('000300', '沪深300', 2), ('000905', '中证500', 3), ('000852', '中证1000', 4), ('932000', '中证2000', 5),
           ('H30269', '红利低波', 6), ('000688', '科创50', 7), ('industry_semiconductor', '半导体', 8), ('industry_nonferrous', '有色金属', 9),
           ('industry_power', '电力', 10), ('industry_medicine', '医药', 11)
)
SELECT index_code, index_name, index_order, 'missing' AS problem, 0::BIGINT AS fund_count
FROM (SELECT * FROM expected EXCEPT SELECT * FROM universe_definitions)
UNION ALL
SELECT index_code, index_name, index_order, 'unexpected', count(*)
FROM universe_trim t
WHERE NOT EXISTS (
    SELECT 1 FROM expected e
    WHERE e.index_code IS NOT DISTINCT FROM t.index_code AND e.index_name IS NOT DISTINCT FROM t.index_name AND e.index_order IS NOT DISTINCT FROM t.index_order
)
GROUP BY index_code, index_name, index_order
