-- include: etf_inputs
, span AS (SELECT min(trade_date) AS low, max(trade_date) AS high FROM trading_days),
windows AS (
    SELECT low + i * 180 AS first_day, least(low + i * 180 + 179, high) AS last_day
    FROM span, (SELECT range::INTEGER AS i FROM range(0, 1000)) r
    WHERE EXISTS (SELECT 1 FROM trading_days WHERE trade_date BETWEEN low + i * 180 AND least(low + i * 180 + 179, high))
),
units AS (
    SELECT 'share_window' AS kind, strftime(first_day, '%Y-%m-%d') || '/' || strftime(last_day, '%Y-%m-%d') AS unit,
           (SELECT count(*) FROM etf_share_feed WHERE exchange = 'SZSE' AND stat_date BETWEEN first_day AND last_day) AS n,
           (SELECT count(*) = 0 FROM shares WHERE exchange = 'SZSE' AND date BETWEEN first_day AND last_day) AS bad
    FROM windows
    UNION ALL
    SELECT 'nav_fund', u.fund_code, (SELECT count(*) FROM nav_rows r WHERE r.fund_code = u.fund_code), (SELECT count(*) = 0 FROM navs n WHERE n.fund_code = u.fund_code)
    FROM universe u
    UNION ALL
    SELECT 'dividend_year', y::VARCHAR,
           (SELECT count(*) FROM etf_dividend_feed WHERE year(record_date) = y
              AND lpad(regexp_replace(trim(fund_code), '\.0$', ''), 6, '0') IN (SELECT fund_code FROM universe)),
           (SELECT count(*) FROM dividend_rows WHERE year(record_date) = y) > (SELECT count(*) FROM dividends WHERE year(record_date) = y)
    FROM span, range(1900, 2200) AS r(y) WHERE y BETWEEN year(low) AND year(high)
),
classed AS (
    SELECT kind, unit, n AS "rows", CASE WHEN n = 0 THEN 'empty' WHEN bad THEN 'failed' ELSE 'successful' END AS status FROM units
)
SELECT kind, unit, "rows", status, status = 'failed' OR (status = 'empty' AND kind <> 'dividend_year') AS blocks_publishing
FROM classed WHERE EXISTS (SELECT 1 FROM universe)
