-- include: margin_inputs
, keys AS (SELECT DISTINCT exchange, security_code FROM selected),
priced AS (SELECT DISTINCT exchange, security_code FROM prices)
SELECT k.exchange, k.security_code,
       (SELECT count(*) FROM keys) AS sample_total,
       (SELECT count(*) FROM keys WHERE (exchange, security_code) IN (SELECT (exchange, security_code) FROM priced)) AS priced,
       (SELECT count(*) FROM keys) - (SELECT count(*) FROM keys WHERE (exchange, security_code) IN (SELECT (exchange, security_code) FROM priced)) AS unpriced
FROM keys k WHERE (k.exchange, k.security_code) NOT IN (SELECT (exchange, security_code) FROM priced)
