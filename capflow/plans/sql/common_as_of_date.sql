-- include: etf_inputs
SELECT as_of_date FROM as_of WHERE as_of_date IS NOT NULL
