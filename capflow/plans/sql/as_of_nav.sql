-- include: etf_inputs
SELECT fund_code, (SELECT as_of_date FROM as_of) AS as_of_date, as_of_unit_nav, as_of_position AS as_of_nav_position
FROM as_of_rows
